"""Declared schemas of the input tables, the JSON payloads and the stored tables.

Reading with a declared schema avoids inference passes over large feeds and makes a
changed upstream column type fail loudly at the scan instead of deep inside a job.
"""

from pyspark.sql import types as T

TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(), "timestamp": T.TimestampType()}


def columns(text: str) -> T.StructType:
    """The schema for a list such as ``"seq bigint, code string"``, also without a session."""
    pairs = [column.split() for column in text.split(", ")]
    return T.StructType([T.StructField(name, TYPES[kind]) for name, kind in pairs])


# Raw topic messages as landed: one row per delivered message (re-landed copies included).
FEED = T.StructType([
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("msg_partition", T.IntegerType(), False),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("payload", T.StringType(), True),
    T.StructField("arrival_ts", T.TimestampType(), False),
])

COMPANIES = T.StructType([
    T.StructField("row_no", T.LongType(), False),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("last_sale", T.DoubleType(), True),
    T.StructField("market_cap", T.DoubleType(), True),
    T.StructField("ipo_year", T.IntegerType(), True),
    T.StructField("sector", T.StringType(), True),
    T.StructField("industry", T.StringType(), True),
])

SNAPSHOTS = T.StructType([
    T.StructField("fit_time", T.LongType(), False),
    T.StructField("code", T.StringType(), False),
    T.StructField("mean", T.DoubleType(), True),
    T.StructField("stdev", T.DoubleType(), True),
])

CHANNELS = T.StructType([
    T.StructField("entry_no", T.IntegerType(), False),
    T.StructField("channel", T.StringType(), False),
])

# Payload fields are read as text: a JSON number and a JSON string holding a number both
# arrive as its text, and the numeric checks happen on the text afterwards.
# SEAL belongs to the object that decoding appends to each payload.
SEAL = "_seal"

# Names are variants, so that a number or an object sent for one is told from a string.
STOCK_PAYLOAD = T.StructType([
    T.StructField("ticker", T.VariantType()),
    T.StructField("quote_time", T.StringType()),
    T.StructField("bid_price_4d", T.StringType()),
    T.StructField("ask_price_4d", T.StringType()),
    T.StructField(SEAL, T.StringType()),
])

FOREX_PAYLOAD = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("code", T.VariantType()),
    T.StructField("bid_price", T.StringType()),
    T.StructField("ask_price", T.StringType()),
    T.StructField(SEAL, T.StringType()),
])

# Typed quotes, the common shape both feeds decode into.  seq (the message id) breaks ties
# between quotes with the same time.
QUOTES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("time", T.LongType(), False),
    T.StructField("code", T.StringType(), False),
    T.StructField("bid_price", T.DoubleType(), False),
    T.StructField("ask_price", T.DoubleType(), False),
])

# Stored stock prices: the typed table the web front end and refits read, plus seq.
STOCK_PRICES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("time", T.LongType(), False),
    T.StructField("code", T.StringType(), False),
    T.StructField("bid_price", T.DoubleType(), True),
    T.StructField("ask_price", T.DoubleType(), True),
    T.StructField("mid_price", T.DoubleType(), True),
    T.StructField("bid_ask_spread", T.DoubleType(), True),
    T.StructField("lagged_price", T.DoubleType(), True),
    T.StructField("percent_change", T.DoubleType(), True),
])

# Stored forex prices; unlike the stock table it carries the processing time.
FOREX_PRICES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("processing_time", T.TimestampType(), True),
    T.StructField("time", T.LongType(), False),
    T.StructField("code", T.StringType(), False),
    T.StructField("bid_price", T.DoubleType(), True),
    T.StructField("ask_price", T.DoubleType(), True),
    T.StructField("mid_price", T.DoubleType(), True),
    T.StructField("bid_ask_spread", T.DoubleType(), True),
    T.StructField("lagged_mid_price", T.DoubleType(), True),
    T.StructField("percent_change", T.DoubleType(), True),
])

BASELINES = T.StructType([
    T.StructField("time", T.LongType(), False),
    T.StructField("code", T.StringType(), False),
    T.StructField("mean", T.DoubleType(), True),
    T.StructField("stdev", T.DoubleType(), True),
])

ANOMALIES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("time", T.LongType(), False),
    T.StructField("code", T.StringType(), False),
    T.StructField("percent_change", T.DoubleType(), True),
    T.StructField("num_of_std_away", T.DoubleType(), True),
])

REJECTS = T.StructType([
    T.StructField("feed", T.StringType(), False),
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("reason", T.StringType(), False),
    T.StructField("payload", T.StringType(), True),
])
