"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the time texts found in the raw tables.
ACTION_TIME_FORMAT = "yyyy-MM-dd H:mm:ss"  # hour not zero-padded
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DIGITS13_PATTERN = r"\A[0-9]{13}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_tokens(text: str | Column, sep: str = " ") -> Column:
    """Split on a literal separator the way ``String.split`` does on the JVM.

    Inner empty tokens stay, trailing empty tokens are dropped, and a text made
    only of separators (or the empty text) gives no tokens at all.  Spark's own
    ``split`` keeps trailing empties, so they are stripped first.
    """
    quoted = re.escape(sep)
    stripped = F.regexp_replace(col(text), f"(?:{quoted})+$", "")
    return F.when(col(text).isNull(), F.lit(None)).when(
        stripped == "", F.array().cast("array<string>")
    ).otherwise(F.split(stripped, quoted, -1))


def plain_split(text: str | Column, sep: str) -> Column:
    """Split on a literal separator keeping every token, trailing empties included."""
    return F.split(col(text), re.escape(sep), -1)


def is_integer_text(text: str | Column) -> Column:
    """True when the text is an optionally signed run of ASCII digits fitting a long."""
    c = col(text)
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def integer_or_null(text: str | Column) -> Column:
    """The text as a long when it is a plain decimal integer, else null."""
    c = col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def id_list(text: str | Column) -> Column:
    """The integers of a comma-joined list, in order; spaces around them and other tokens go."""
    ids = F.transform(F.split(col(text), ","), lambda t: integer_or_null(F.trim(t)))
    return F.filter(ids, lambda i: i.isNotNull())


def action_ts(c: str | Column = "action_time") -> Column:
    """Parse an action time text (``yyyy-MM-dd H:mm:ss``) in the session zone (UTC)."""
    return F.try_to_timestamp(col(c), F.lit(ACTION_TIME_FORMAT))


def report_ts(c: str | Column) -> Column:
    """Parse a report time text (``yyyy-MM-dd HH:mm:ss``); anything else is null."""
    return F.try_to_timestamp(col(c), F.lit(REPORT_TIME_FORMAT))


def half_up_ratio(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals, exactly.

    Works in integers, ``((2 * 10^p * n + d) div (2 * d)) / 10^p``, so the result does
    not depend on binary floating point.  A zero or null divisor gives null.  Meant
    for non-negative counts and sums.
    """
    n = col(numerator).cast("long")
    d = col(denominator).cast("long")
    scale = 10**places
    q = F.when(d != 0, (F.lit(2 * scale) * n + d).cast("long") / (F.lit(2) * d))
    return (F.floor(q) / F.lit(scale)).cast("double")


def epoch_ms_ts(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(col(ms))


def blank(text: str | Column) -> Column:
    """Null, empty or only white space."""
    c = col(text)
    return c.isNull() | ~c.rlike(r"[^\x00-\x20]")


_JSON_END = "end-7f3a"


def json_doc(text: str | Column) -> Column:
    """Parse JSON text into a VARIANT; malformed text, or more text after it, gives null.

    The parser stops at the end of the first value, so the text is read as an element of an
    array, with a marker after it.  Text that closes the array itself never reaches the marker.
    The array is bound to a lambda variable, so it is parsed once.
    """
    items = F.try_parse_json(F.concat(F.lit("["), col(text), F.lit(f',"{_JSON_END}"]')))

    def only_value(parsed: Column) -> Column:
        whole = F.try_variant_get(parsed, "$[1]", "string") == _JSON_END
        whole &= F.try_variant_get(parsed, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(parsed, "$[0]", "variant"))

    return F.get(F.transform(F.array(items), only_value), F.lit(0))


def is_json_object(doc: Column) -> Column:
    """True when a parsed VARIANT holds a JSON object."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def json_type(doc: Column, path: str) -> Column:
    """The JSON type name of a field (``STRING``, ``BIGINT``, ``OBJECT<...>``...), null if absent."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def json_string(doc: Column, path: str) -> Column:
    """A field as text: strings as given, other scalars as their text, JSON null as null."""
    return F.try_variant_get(doc, path, "string")


def json_strict_string(doc: Column, path: str) -> Column:
    """A field only when it is a JSON string; other types give null."""
    return F.when(json_type(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


_INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def json_integer(doc: Column, path: str) -> Column:
    """A field only when it is a JSON integer number that fits a long; else null."""
    t = json_type(doc, path)
    integral = t.isin(_INTEGRAL_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(integral, F.try_variant_get(doc, path, "bigint"))
