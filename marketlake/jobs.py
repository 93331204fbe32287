"""The batch jobs by name, for the command line."""

from __future__ import annotations

from marketlake.plans import coverage, equity, messages, minute_bars, research, ticks
from marketlake.streaming import topics

BATCH_JOBS = {
    "daily_change": equity.publish_daily_change,
    "index_equity_bars": equity.index_equity_bars,
    "split_bars_by_company": equity.split_bars_by_company,
    "company_bars": equity.company_bars,
    "distinct_companies": equity.distinct_companies,
    "bars_preview": equity.bars_preview,
    "validate_equity_bars": equity.validate_equity_bars,
    "dedup_equity_bars": equity.dedup_equity_bars,
    "close_to_close_returns": equity.close_to_close_returns,
    "moving_average_close": equity.moving_average_close,
    "rolling_volatility": equity.rolling_volatility,
    "ewma_close": equity.ewma_close,
    "longest_up_streak": equity.longest_up_streak,
    "max_drawdown": equity.max_drawdown,
    "opening_gaps": equity.opening_gaps,
    "volume_spikes": equity.volume_spikes,
    "top_movers_daily": equity.top_movers_daily,
    "market_breadth_daily": equity.market_breadth_daily,
    "sector_daily_change": equity.sector_daily_change,
    "daily_bars_from_ticks": ticks.daily_bars_from_ticks,
    "minute_bars_from_ticks": ticks.minute_bars_from_ticks,
    "vwap_by_ticker_day": ticks.vwap_by_ticker_day,
    "approx_distinct_tickers_daily": ticks.approx_distinct_tickers_daily,
    "approx_trade_size_quantiles": ticks.approx_trade_size_quantiles,
    "sample_ticks": ticks.sample_ticks,
    "order_flow_imbalance": ticks.order_flow_imbalance,
    "investor_type_mix": ticks.investor_type_mix,
    "block_trades": ticks.block_trades,
    "session_ranges": ticks.session_ranges,
    "latest_price": ticks.latest_price,
    "late_ticks": ticks.late_ticks,
    "duplicate_ticks": ticks.duplicate_ticks,
    "minute_ticks": ticks.minute_ticks,
    "curated_ticks": ticks.curated_ticks,
    "trade_markouts": ticks.trade_markouts,
    "total_volume_per_ticker": minute_bars.total_volume_per_ticker,
    "ticker_summary": minute_bars.ticker_summary,
    "weekly_ticker_summary": minute_bars.weekly_ticker_summary,
    "minute_bar_revisions": minute_bars.minute_bar_revisions,
    "missing_minutes": minute_bars.missing_minutes,
    "bar_tick_reconciliation": minute_bars.bar_tick_reconciliation,
    "week_minute_bars": minute_bars.week_minute_bars,
    "week_minute_bars_json": minute_bars.week_minute_bars_json,
    "curated_minute_bars": minute_bars.curated_minute_bars,
    "curated_coin_bars": messages.curated_coin_bars,
    "coin_daily_change": messages.coin_daily_change,
    "coin_feed_gaps": messages.coin_feed_gaps,
    "coin_return_correlation": messages.coin_return_correlation,
    "republish_coin_history": messages.republish_coin_history,
    "message_first_date": messages.message_first_date,
    "malformed_messages": messages.malformed_messages,
    "feed_date_quality": messages.feed_date_quality,
    "publish_coin_feed": messages.publish_coin_feed,
    "fetch_coin_feed": messages.fetch_coin_feed,
    "unknown_tickers": coverage.unknown_tickers,
    "instrument_activity": coverage.instrument_activity,
    "unknown_ticker_matches": coverage.unknown_ticker_matches,
    "crossover_backtest": research.crossover_backtest,
    "double_bottoms": research.double_bottoms,
    "market_beta": research.market_beta,
    "return_profile_clusters": research.return_profile_clusters,
    "similar_price_paths": research.similar_price_paths,
    "volatility_regimes": research.volatility_regimes,
    "next_day_direction_model": research.next_day_direction_model,
    "tickers_traded_in_period": research.tickers_traded_in_period,
    "archive_topic_records": topics.archive_topic_records,
    "index_realtime_messages": topics.index_realtime_messages,
    "launch_live_jobs": topics.launch_live_jobs,
    "resume_live_jobs": topics.resume_live_jobs,
}
