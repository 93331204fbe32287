"""Column -> Column helpers: typed parsing of feed text, JSON, and exchange time."""

from marketlake.functions.parsing import (
    decode_utf8,
    encode_utf8,
    feed_day,
    feed_url,
    first_bar_date,
    first_element_time,
    normalise_feed_dates,
    parse_bars,
    parse_date,
    parse_price,
    parse_volume,
    pct_change,
    ratio_change,
    to_json_keep_nulls,
)
from marketlake.functions.timefns import (
    event_instant,
    format_bar_time,
    instant_to_local,
    local_minute,
    local_timestamp,
    local_to_instant,
    normalise_time_of_day,
    seconds_of_day,
    session_minute,
    utc_date,
    week_start,
    week_window,
)

__all__ = [
    "decode_utf8",
    "encode_utf8",
    "event_instant",
    "feed_day",
    "feed_url",
    "first_bar_date",
    "first_element_time",
    "format_bar_time",
    "instant_to_local",
    "local_minute",
    "local_timestamp",
    "local_to_instant",
    "normalise_feed_dates",
    "normalise_time_of_day",
    "parse_bars",
    "parse_date",
    "parse_price",
    "parse_volume",
    "pct_change",
    "ratio_change",
    "seconds_of_day",
    "session_minute",
    "to_json_keep_nulls",
    "utc_date",
    "week_start",
    "week_window",
]
