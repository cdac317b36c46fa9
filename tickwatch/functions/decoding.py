"""Column expressions that decode feed payloads inside the JVM.

Parsing uses ``from_json``, and a seal after the payload tells malformed JSON (cut messages,
missing colons, trailing commas or text, non-object values) without a Python UDF.
Numbers may arrive as JSON numbers or as strings holding a number; both reach us as text
and are checked with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickwatch.sources import schemas

BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"

# Feed suffix the stock vendor appends to every ticker, and the prefix of currency
# channel names on the subscription list.
STOCK_FEED_SUFFIX = ".NB"
FOREX_CHANNEL_PREFIX = "fxq:pair:"

# Fixed-point scale of stock prices on the wire (1/10,000).
PRICE_4D_SCALE = 10000.0

# Quote time of a currency message: seconds precision, optional 1-3 digit fraction, UTC.
FOREX_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?Z\z"

# A decimal number as text, with nothing around it.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _seal(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def parse_payload(payload: Column, schema) -> Column:
    """The payload and a seal as an array of two structs, with the schema's fields as text.

    A JSON reader stops at the end of the first value and ignores what follows it.  So the
    payload is read as the first of two elements, and the second holds a hash of the payload:
    it is found in its place only if nothing but one value stands before it.
    """
    sealed = F.concat(F.lit("["), payload, F.lit(f',{{"{schemas.SEAL}":"'), _seal(payload), F.lit('"}]'))
    return F.from_json(sealed, ArrayType(schema), {
        "mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})


def string_value(value: Column) -> Column:
    """The text of a variant that holds a JSON string, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def present_value(value: Column) -> Column:
    """Whether a variant field is there and is not a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def parsed_once(parsed: Column) -> Column:
    """What was parsed or typed, produced so that it is computed exactly once per message.

    The optimizer inlines a projected expression into every filter and projection that
    uses it, so validity checks pushed toward the scan would parse the payload again (once
    per use).  Emitting it from a one-element ``explode`` makes it a generator
    output, which filters cannot be pushed below, so the work is done once per message.
    """
    return F.explode(F.array(parsed))


def is_json_object(parsed: Column, payload: Column) -> Column:
    """Whether what ``parse_payload`` gave for ``payload`` is one JSON object and nothing else."""
    sealed = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[schemas.SEAL] == _seal(payload))
    return F.coalesce(sealed & F.get(parsed, F.lit(0)).isNotNull(), F.lit(False))


def number(text: Column) -> Column:
    """The text as a double when it holds a number, which overflows to infinity, else NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def finite(value: Column) -> Column:
    """The value when it is finite, else NULL."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def integral(value: Column) -> Column:
    """The double as a bigint when it is an integral number, else NULL."""
    return F.when((F.abs(value) < 9.0e18) & (value == F.floor(value)), value.cast("bigint"))


def strip_feed_suffix(ticker: Column, suffix: str = STOCK_FEED_SUFFIX) -> Column:
    """Remove one trailing feed suffix when present; other tickers are kept unchanged."""
    return F.when(ticker.endswith(suffix),
                  ticker.substr(F.lit(1), F.length(ticker) - len(suffix))).otherwise(ticker)


def strip_prefix(text: Column, prefix: str) -> Column:
    """The text after ``prefix`` when it starts with it, else NULL."""
    return F.when(text.startswith(prefix), text.substr(F.lit(len(prefix) + 1), F.length(text)))


def reason(is_object: Column, fields_present: Column, values_ok: Column) -> Column:
    """First failing check, or NULL for a valid message."""
    return (F.when(~is_object, F.lit(BAD_JSON))
            .when(~fields_present, F.lit(MISSING_FIELD))
            .when(~values_ok, F.lit(BAD_VALUE)))
