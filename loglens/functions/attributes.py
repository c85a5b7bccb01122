"""Pipe-joined ``key=value`` attribute texts, read and written with array functions.

Reading splits on ``|`` and each pair on ``=``; pairs without exactly two parts
are skipped and the first pair with the wanted key wins.  Setting replaces the
value of an existing key and never adds one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pairs(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, r"\|", -1), lambda p: F.split(p, "=", -1)), lambda kv: F.size(kv) == 2)


def read_attribute(text: Column, key: str) -> Column:
    """The value of ``key`` in a pipe-joined ``k=v`` text, or null."""
    matches = F.filter(_pairs(text), lambda kv: kv[0] == F.lit(key))
    return F.get(F.get(matches, 0), 1)


def set_attribute(text: Column, key: str, value: Column) -> Column:
    """Replace the value of ``key`` wherever it appears; other pairs are kept as written."""
    pieces = F.split(text, r"\|", -1)

    def replace(p: Column) -> Column:
        kv = F.split(p, "=", -1)
        return F.when((F.size(kv) == 2) & (kv[0] == F.lit(key)), F.concat(F.lit(key + "="), value)).otherwise(p)

    return F.array_join(F.transform(pieces, replace), "|")


def pack_attributes(pairs: Sequence[tuple[str, Column]]) -> Column:
    """Join (key, value) columns into one ``k=v|k=v`` text."""
    parts = []
    for k, v in pairs:
        parts.append(F.concat(F.lit(f"{k}="), F.coalesce(v.cast("string"), F.lit(""))))
    return F.concat_ws("|", *parts)
