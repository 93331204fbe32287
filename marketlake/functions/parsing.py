"""Column functions that turn feed text into typed values.

Spark runs with ANSI mode on, where a plain ``cast`` of bad text throws.
Every parser here guards the text with a pattern and uses ``try_*``
expressions, so bad input becomes NULL and the row is kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.schemas import COIN_BARS

# Patterns end in \z, as $ would also accept a final line break.
# A day written exactly as yyyy-MM-dd.
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# A plain decimal number, optionally signed and space-padded.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*\z"
# Whole shares: optional sign and digits, then an optional fraction to drop.
VOLUME_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*\z"
# Feed timestamps: yyyy-MM-ddTHH:mm:ss, a point and one to six digits.
FEED_TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}\z"
# A time of day written as HH:mm:ss.
TIME_OF_DAY_PATTERN = r"^([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """Text to DATE when it is exactly ``yyyy-MM-dd`` and a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_price(c) -> Column:
    """Text to DOUBLE when it is a plain decimal number, else NULL (``n/a``, ``-``, ``1e6``)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def parse_volume(c) -> Column:
    """Text to BIGINT, truncating a fraction (``"1200.7"`` is 1200).

    The integer part is taken as text and cast directly, so no digit is lost
    above 2**53; exponents, ``NaN``, blanks and values outside BIGINT are NULL.
    """
    c = _col(c)
    return F.when(c.rlike(VOLUME_PATTERN), F.regexp_extract(c, VOLUME_PATTERN, 1).try_cast("long"))


def pct_change(open_: Column, close: Column) -> Column:
    """Open-to-close change in percent, unrounded; NULL when either is NULL or open is 0."""
    return F.try_divide(close - open_, open_) * F.lit(100.0)


def ratio_change(new: Column, old: Column) -> Column:
    """``new / old - 1``; NULL when either is NULL or ``old`` is 0."""
    return F.try_divide(new, old) - F.lit(1.0)


def decode_utf8(c) -> Column:
    """Binary to text as UTF-8; invalid byte sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(_col(c).cast("string"))


# Single quotes and NaN are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(c) -> Column:
    """Whether text is one JSON value and nothing else; NULL for NULL.

    The JSON reader stops after the first value, so the text is read as the first of two
    array elements: anything left over after it spoils the array.
    """
    c = _col(c)
    pair = F.from_json(F.concat(F.lit("["), c, F.lit(', "end of text"]')), "array<string>", STRICT_JSON)
    whole = (F.size(pair) == 2) & (F.try_element_at(pair, F.lit(2)) == "end of text")
    return F.when(c.isNotNull(), F.coalesce(whole, F.lit(False)))


def json_starts_with(c, first: str) -> Column:
    """Whether the first character of JSON text is ``first``, which tells the kind of its value."""
    return F.ltrim(_col(c), F.lit(" \t\r\n")).startswith(first)


def json_elements(c) -> Column:
    """The elements of a JSON array, each as text (null as NULL); NULL for any other value."""
    return F.from_json(_col(c), "array<string>", STRICT_JSON)


def may_be_bar(element: Column) -> Column:
    """Whether an array element is an object or null, given its text."""
    return element.isNull() | element.startswith("{")


def parse_bars(c, schema=COIN_BARS) -> Column:
    """JSON text to an array of bar structs.

    Malformed text, JSON null and arrays without objects or nulls give NULL; a
    bare object gives a one-element array. Elements of other kinds and unknown
    keys are left out, and a quoted number in a numeric field is NULL.
    """
    c = _col(c)
    bars = F.transform(
        F.filter(json_elements(c), may_be_bar), lambda e: F.from_json(e, schema.elementType, STRICT_JSON)
    )
    return F.when(is_json(c), F.coalesce(F.from_json(c, schema, STRICT_JSON), F.when(F.size(bars) > 0, bars)))


def feed_day(c) -> Column:
    """A feed timestamp such as ``2023-11-20T23:59:59.999`` cut to ``yyyy-MM-dd``.

    Only ``yyyy-MM-ddTHH:mm:ss`` followed by a point and one to six digits,
    zero-padded and a real date and time, is accepted; anything else
    (absent, no fraction, seven digits, trailing ``Z``) gives NULL.
    """
    c = _col(c)
    day = F.regexp_extract(c, FEED_TIMESTAMP_PATTERN, 1)
    return F.when(c.rlike(FEED_TIMESTAMP_PATTERN) & F.try_to_date(day, "yyyy-MM-dd").isNotNull(), day)


def normalise_feed_dates(bars) -> Column:
    """Rewrite ``Date`` of every bar element with :func:`feed_day`, keeping the element."""
    return F.transform(
        _col(bars),
        lambda b: F.when(b.isNotNull(), b.withField("Date", feed_day(b["Date"]))),
    )


def to_json_keep_nulls(c) -> Column:
    """Serialise a struct or array as JSON text, writing NULL fields explicitly."""
    return F.to_json(_col(c), {"ignoreNullFields": "false"})


def encode_utf8(c) -> Column:
    """Text to UTF-8 bytes for a message key or value."""
    return F.encode(_col(c), "UTF-8")


def feed_url(base: str, name, slice_=None) -> Column:
    """Request URL of a coin's history, or of one numbered slice of it; the name is percent-encoded."""
    url = F.concat(F.lit(base), F.replace(F.url_encode(_col(name)), F.lit("+"), F.lit("%20")))
    if slice_ is None:
        return url
    s = _col(slice_)
    return F.when(s.isNull(), url).otherwise(F.concat(url, s.cast("string")))


def first_bar_date(bars) -> Column:
    """The ``Date`` of the first bar element as a DATE; NULL for an empty array or a NULL element."""
    return parse_date(F.try_element_at(_col(bars), F.lit(1))["Date"])


def first_element_time(ticks) -> Column:
    """The ``time`` (``HH:mm:ss``) of a tick array's first element as a time-of-day text.

    NULL for an empty array, a NULL first element, or a time that does not parse.
    """
    first = F.try_element_at(_col(ticks), F.lit(1))
    t = first["time"]
    return F.when(t.rlike(TIME_OF_DAY_PATTERN), t)
