"""Record schemas of the market feeds and of the documents the jobs publish.

Every field is nullable: none of the feeds enforces a key or a value.
"""

from pyspark.sql import types as T

# Fields of one coin price bar, as the price feed and the coin topic carry it.
COIN_BAR = T.StructType(
    [
        T.StructField("Name", T.StringType()),
        T.StructField("Symbol", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.DoubleType()),
        T.StructField("Market Cap", T.DoubleType()),
    ]
)
COIN_BARS = T.ArrayType(COIN_BAR)

# Daily equity bars as they arrive: every field is text.
RAW_EQUITY_BAR = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("adj_close", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("company", T.StringType()),
    ]
)

# Daily equity bars after typing.
EQUITY_BAR = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("company", T.StringType()),
    ]
)

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]

# Intraday trade ticks.
TICK = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("orderType", T.StringType()),
        T.StructField("investorType", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("averagePrice", T.DoubleType()),
        T.StructField("orderCount", T.LongType()),
        T.StructField("prevPriceChange", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# One-minute bars fetched from a history service.
MINUTE_BAR = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Records of a message topic, in the layout of the message-log table.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
    ]
)

# One HTTP request to the coin price feed and its response.
FEED_RESPONSE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("coin", T.StringType()),
        T.StructField("slice", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Listed equities and coins.
INSTRUMENT = T.StructType(
    [
        T.StructField("instrument_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("company_type", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Field types of the per-ticker summary index, in mapping order.
TICKER_SUMMARY_MAPPING = [
    ("ticker", "keyword"),
    ("companyType", "keyword"),
    ("total_volume", "long"),
    ("max_high", "double"),
    ("min_low", "double"),
    ("first_time", "date"),
    ("first_open_value", "double"),
    ("end_time", "date"),
    ("end_open_value", "double"),
    ("price_range_percent", "double"),
    ("growth", "double"),
]

# Date fields of that index are text in this format.
INDEX_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# One minute-bar element of a packed weekly array.
PACKED_MINUTE_BAR = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
