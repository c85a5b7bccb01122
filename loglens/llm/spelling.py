"""Groups spelling variants: words that differ by one letter, led by the most frequent form.

Pairs of near words come from composing finite-state machines: a minimal acceptor of the
vocabulary, a transducer that changes one letter, and the acceptor again.  The whole machine
would not fit one task, so it is built in parts.  One changed letter leaves one half of a word
as it is, so the words that share a half form a part, and the machine is built from their other
halves.  A part that is still too large is cut at the middle of the range where the change may
lie, until that range is one letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpoint_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
PART_WORDS = 10_000
"""Parts with more words are cut, so a task never holds more at once."""

def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n) of the runs of Latin letters in ``text``, with A-Z as lower case.

    Only words of ``shortest`` letters or more that occur ``least`` times or more are kept.
    """
    low = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(low, F.lit(LETTERS), F.lit(0))).alias("word"))
    words = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return words.where(F.col("n") >= least)


class Machine:
    """Minimal acceptors of sorted, distinct words; equal endings are one state in all of them."""

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        #: Per state: whether a word ends here, and per letter the next state and the number of
        #: words that come before.  These numbers add up to a word's place in the sorted list.
        self.states: list[tuple[bool, dict[str, tuple[int, int]]]] = []
        self.sizes: list[int] = []

    def _state(self, ends: bool, arcs: list[tuple[str, int]]) -> int:
        key = (ends, *arcs)
        if key not in self.known:
            self.known[key] = len(self.states)
            before, numbered = int(ends), {}
            for letter, state in arcs:
                numbered[letter] = (state, before)
                before += self.sizes[state]
            self.states.append((ends, numbered))
            self.sizes.append(before)
        return self.known[key]

    def accept(self, words: list[str]) -> int:
        """The first state of the acceptor of these words."""
        path: list[list] = [[False, []]]  # the states along the last word, still open
        last = ""
        for word in [*words, ""]:
            shared = len(commonprefix([last, word]))
            while len(path) > shared + 1:
                state = self._state(*path.pop())
                path[-1][1].append((last[len(path) - 1], state))
            path.extend([False, []] for _ in word[shared:])
            path[-1][0] |= bool(word)
            last = word
        path[0][0] = "" in words[:1]
        return self._state(*path[0])

    def _same_rest(self, a: int, b: int, i: int, j: int, barred: str, after: str) -> Iterator[tuple[int, int]]:
        """Words that go on alike from two states, not with the letter ``barred``."""
        todo = [(a, b, i, j, barred)]
        while todo:
            a, b, i, j, barred = todo.pop()
            (a_ends, a_arcs), (b_ends, b_arcs) = self.states[a], self.states[b]
            if a_ends and b_ends and not (barred and barred == after):
                yield i, j
            for letter, (state, before) in a_arcs.items():
                if letter in b_arcs and letter != barred:
                    other, ahead = b_arcs[letter]
                    todo.append((state, other, i + before, j + ahead, ""))

    def replaced(self, start: int) -> Iterator[tuple[int, int]]:
        """Places of the words that differ in one letter."""
        todo = [(start, 0)]
        while todo:
            state, i = todo.pop()
            arcs = self.states[state][1].values()
            for (a, before), (b, ahead) in combinations(arcs, 2):
                yield from self._same_rest(a, b, i + before, i + ahead, "", "")
            todo.extend((a, i + before) for a, before in arcs)

    def inserted(self, short: int, long: int, after: str) -> Iterator[tuple[int, int]]:
        """Places of the words of which the second has one letter more.

        A letter that joins equal ones counts as the last of them, so each pair comes once.
        ``after`` is the letter that follows all these words.
        """
        todo = [(short, long, 0, 0)]
        while todo:
            a, b, i, j = todo.pop()
            a_arcs, b_arcs = self.states[a][1], self.states[b][1]
            for letter, (state, ahead) in b_arcs.items():
                yield from self._same_rest(a, state, i, j + ahead, letter, after)
                if letter in a_arcs:
                    other, before = a_arcs[letter]
                    todo.append((other, state, i + before, j + ahead))


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of all near pairs of each part; rows come sorted by part."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    pairs: list[tuple[str, str, int]] = []
    for (_, after), part in groupby(rows, itemgetter(0, 1)):
        first = next(part)
        second = next(part, None)
        if second is None:
            continue
        kinds = ([], [])
        for _, _, has_more, middle, word, n in (first, second, *part):
            kinds[has_more].append((middle, word, n))
        short, long = map(sorted, kinds)
        if not long:
            continue
        machine = Machine()
        start = machine.accept([m for m, *_ in long])
        found = [(long[i], long[j]) for i, j in machine.replaced(start)]
        if short:
            other = machine.accept([m for m, *_ in short])
            found += [(short[i], long[j]) for i, j in machine.inserted(other, start, after)]
        for (_, a, a_n), (_, b, b_n) in found:
            pairs += (a, b, b_n), (b, a, a_n)
        if len(pairs) > 50_000:
            yield _batch(pairs)
            pairs = []
    yield _batch(pairs)


def _batch(pairs: list[tuple[str, str, int]]) -> pa.RecordBatch:
    columns = zip(*pairs, strict=True) if pairs else ([], [], [])
    kinds = (pa.string(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): for each word all words at one inserted, deleted or replaced letter.

    ``words`` has distinct ``word`` and its count ``n``.  A part is named by ``size``, the letters
    of its longer words, by the range ``low`` to ``high`` of the changed letter in those, and by
    what stands before and after that range.  Each word is in parts of its own size and, as the
    shorter one of a pair, in parts of the next.
    """
    checkpoint_dir(words.sparkSession)
    size = F.length("word")
    roles = F.array(*[F.struct((size + more).alias("size"), F.lit(not more).alias("long")) for more in (0, 1)])
    rows = words.select("word", "n", F.explode(roles).alias("role")).select("word", "n", "role.*")
    rows = _cut(rows, F.lit(0), F.col("size"))
    while True:
        end = F.col("high") - F.when(F.col("long"), 0).otherwise(1)
        head, tail = F.substring("word", F.lit(1), F.col("low")), F.substring("word", end + 1, F.length("word"))
        part = F.concat_ws(" ", "size", "low", "high", head, tail)
        rows = rows.withColumn("part", part).withColumn("tail", tail).withColumn("end", end)
        crowded = rows.where("high - low > 1").groupBy(F.xxhash64("part").alias("key")).agg(F.count(F.lit(1)).alias("words"))
        crowded = crowded.where(F.col("words") > PART_WORDS).select("key").checkpoint()
        if crowded.isEmpty():
            break
        keyed = rows.withColumn("key", F.xxhash64("part"))
        columns = ["word", "n", "size", "long", "low", "high"]
        whole = keyed.join(crowded, "key", "left_anti").select(columns)
        large = keyed.join(crowded, "key", "left_semi").select(columns).where("high - low > 1")
        single = keyed.join(crowded, "key", "left_semi").select(columns).where("high - low = 1")
        rows = whole.union(single).union(_cut(large, F.col("low"), F.col("high"))).checkpoint()
    middle = F.substring("word", F.col("low") + 1, F.col("end") - F.col("low"))
    rows = rows.select("part", F.substring("tail", 1, 1).alias("after"), F.col("long").cast("int"), middle.alias("middle"), "word", "n")
    rows = rows.repartition("part").sortWithinPartitions("part")
    return rows.mapInArrow(_compose, "word string, near string, near_n long")


def _cut(rows: DataFrame, low: Column, high: Column) -> DataFrame:
    """Each row twice: with the first and with the second half of its range."""
    middle = F.floor((low + high) / 2).cast("int")
    halves = [F.struct(a.alias("low"), b.alias("high")) for a, b in ((low, middle), (middle, high))]
    columns = [c for c in rows.columns if c not in ("low", "high")]
    return rows.select(*columns, F.explode(F.array(*halves)).alias("range")).select(*columns, "range.*")


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of the texts.

    A word's form is its most frequent near word (equal counts: the first in code-point order),
    if that is at least ``times`` as frequent; else null, and so is ``form_n``.  The root is where
    following the forms ends; a word without form is its own root.  ``n_near`` counts near words.
    Null and empty texts have no words, and an empty table gives no rows.  Repeated rows count
    each time.  ``times`` must be more than 1, or forms could go in circles.
    """
    checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, shortest, least).checkpoint()
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first)
    led = F.when(-F.col("best.less") >= F.col("n") * times, F.col("best"))
    found = words.join(near, "word", "left").withColumn("led", led).select(
        "word", F.col("led.near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("led.less")).alias("form_n")
    )
    found = found.checkpoint()
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form; each round doubles the steps that are followed."""
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(ahead, "root", "left").checkpoint()
        links = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where("next is not null").isEmpty():
            return links
