"""Shared helpers: whole texts in Arrow batches, and their words as hash arrays.

``annotate`` runs a per-batch function over the texts of a frame and puts its results
beside the columns that the caller wants to keep.  ``word_chunks`` splits texts into
words without a Python loop per word: a byte table says which bytes belong to a word,
and a word's 64-bit hash comes from running sums over the bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 18
"""Texts are worked on in runs of about this size, so memory doesn't follow the batch."""
BATCH_BYTES = 8 << 20
"""Texts go to Python in batches of about this size, however long they are."""

#: Bytes of a word once A-Z are lower case: digits, letters, everything beyond ASCII.
WORD_BYTES = np.array(
    [48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)]
)
_LOWER = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


class Words(NamedTuple):
    """Words of the rows ``first_row`` up to ``first_row + len(bounds) - 1`` of a batch."""

    first_row: int
    bounds: np.ndarray  #: row i has words bounds[i] to bounds[i + 1]
    hashes: np.ndarray  #: uint64, equal for words that differ only in the case of A-Z
    starts: np.ndarray  #: offset of each word's first byte in ``data``
    ends: np.ndarray
    data: np.ndarray  #: the bytes of these rows
    offsets: np.ndarray  #: where each row begins in ``data``


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return values ^ (values >> _U64(32))


_CODES = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))[_LOWER]
_powers = [np.ones(1, _U64), np.ones(1, _U64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64; longer ones aren't kept."""
    if len(_powers[0]) >= size:
        return _powers[0], _powers[1]
    made = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(max(size, CHUNK_BYTES), base, _U64)
        steps[0] = 1
        made.append(np.multiply.accumulate(steps, out=steps))
    if len(made[0]) == CHUNK_BYTES:
        _powers[:] = made
    return made[0], made[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array, and each row's offsets; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def word_chunks(texts: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> Iterator[Words]:
    """Words of whole texts, in runs of rows of about ``CHUNK_BYTES``."""
    if not len(texts):
        return
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield _words(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row, word_bytes)
        row = end


def _words(data: np.ndarray, offsets: np.ndarray, row: int, word_bytes: np.ndarray) -> Words:
    size = len(data)
    inside = np.zeros(size + 1, bool)
    inside[:size] = word_bytes[data]
    opens, closes = inside[:size].copy(), inside[:size].copy()
    opens[1:] &= ~inside[: max(size - 1, 0)]
    closes &= ~inside[1:]
    joints = offsets[(offsets > 0) & (offsets < size)]
    opens[joints] = inside[joints]
    closes[joints - 1] = inside[joints - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes, first = np.zeros(len(starts), _U64), 0
    while first < len(starts):  # a long text's sums are made piece by piece, cut between words
        last = max(int(np.searchsorted(ends, starts[first] + CHUNK_BYTES, "right")), first + 1)
        low, high = starts[first], ends[last - 1]
        powers, inverse = _power_tables(high - low)
        sums = np.zeros(high - low + 1, _U64)
        np.cumsum(_CODES[data[low:high]] * powers[: high - low], out=sums[1:])
        begins = starts[first:last] - low
        hashes[first:last] = mix((sums[ends[first:last] - low] - sums[begins]) * inverse[begins])
        first = last
    return Words(row, np.searchsorted(starts, offsets), hashes, starts, ends, data, offsets)


def stems(chunk: Words, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, in rising order, hashes of the first so many bytes of each word.

    A word that is shorter than that counts as it is.
    """
    total, out = np.zeros(len(chunk.starts), _U64), []
    codes, powers = np.append(_CODES[chunk.data], _U64(0)), _power_tables(sizes[-1])[0]
    for i in range(sizes[-1]):
        at = chunk.starts + i
        total += codes[np.where(at < chunk.ends, at, len(codes) - 1)] * powers[i]
        if i + 1 in sizes:
            out.append(mix(total + _U64(i + 1)))
    return out


def annotate(
    docs: DataFrame,
    compute: Callable[[pa.Array], list[pa.Array]],
    results: str,
    keep: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """One row per input row: ``row`` (a struct of the kept columns) and the results.

    ``compute`` gets the texts of a batch and returns one array per field of the DDL
    ``results``.  Kept columns sit inside ``row``, so their names can't clash.
    """
    kept = docs.columns if keep is None else keep
    fields = StructType.fromDDL(results)

    def run(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(compute(texts), names=fields.names)

    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    # Only the texts go to Python.  A filter on the results must not run the function again,
    # which "nondeterministic" prevents.
    found = F.arrow_udf(run, fields).asNondeterministic()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), found(F.col(f"`{text}`")).alias("found"))
    return rows.select("row", "found.*")
