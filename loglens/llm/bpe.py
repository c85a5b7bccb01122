"""Byte-pair encoding of whole texts by dynamic programming over prefixes.

The encoding of a word's prefix ends in exactly one token.  ``Codec`` finds that token
for each prefix in turn: an automaton over the vocabulary lists the tokens that end
there, and the right one is the one that the last token of the remaining prefix may
stand beside.  Following the stored tokens backwards gives the ids.  No merge is ever
replayed over a word, and the ids equal those of the merge-by-merge procedure.

The tokenizer file is JSON as the tokenizers library writes it: a BPE model with an
end-of-word suffix over byte symbols, a normaliser of NFC, single spaces and lower case,
and a pattern that cuts texts into words.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from loglens.llm.batches import annotate
from loglens.sources.tables import read_table

FILE = "word_bpe_49k.json"
KNOWN_PARTS = 600_000
"""Encoded words that a worker remembers; beyond that it forgets them all."""
LONG_PART = 5_000
"""Words of so many letters aren't remembered, so that few of them can't fill the memory."""
PIECE = 1 << 20
"""Longer texts are encoded in pieces of about so many letters, cut at white space."""

_NEVER = 1 << 60
_LAST = 0x10000  # a word's last symbol is another symbol than the same byte inside it


def _byte_symbols() -> list[str]:
    """Byte-level BPE shows printable Latin-1 bytes as themselves, others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Codec:
    """Encodes words and texts to token ids, and decodes ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self.strings = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._spaces = regex.compile(r"\s+")
        self._separators = regex.compile("[\x1c-\x1f]")
        self._symbols = _byte_symbols()
        self._library = Tokenizer.from_file(path)

        def inner(token: str) -> str:
            if token.endswith(suffix) and len(token) > len(suffix):
                token = token[: -len(suffix)]
                return token[:-1] + chr(ord(token[-1]) + _LAST)
            return token

        ids = {inner(t): i for t, i in model["vocab"].items()}
        self._merges: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = ids[inner(left)], ids[inner(right)]
            self._merges[a, b] = rank
            made.setdefault(ids[inner(left) + inner(right)], (a, b, rank))
        self._left_edge = self._edges(ids, made, 0)
        self._right_edge = self._edges(ids, made, 1)
        self._automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or i in made:
                self._automaton.add_word(token, (len(token), i))
        self._automaton.make_automaton()
        self._fits: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}

    @staticmethod
    def _edges(ids: dict[str, int], made: dict[int, tuple[int, int, int]], side: int) -> dict[int, list[tuple[int, int]]]:
        """The parts that stand at a token's edge while it is built, each with the rank
        of the merge that ends it, from the single symbol to the whole token."""
        edges = {}
        for token in ids.values():
            steps, until = [(token, _NEVER)], token
            while until in made:
                rank, until = made[until][2], made[until][side]
                steps.append((until, rank))
            edges[token] = steps[::-1]
        return edges

    def _may_adjoin(self, left: int, right: int) -> bool:
        """Whether merging leaves a boundary between two tokens that stand side by side."""
        ends, begins = self._right_edge[left], self._left_edge[right]
        i = j = 0
        while True:
            a, a_until = ends[i]
            b, b_until = begins[j]
            rank = self._merges.get((a, b), _NEVER)
            if rank < a_until and rank <= b_until and rank != _NEVER:
                return False
            if a_until == b_until == _NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word of the text pattern."""
        return self._encode_symbols("".join([self._symbols[b] for b in word.encode()]))

    def _encode_symbols(self, text: str) -> list[int]:
        text = text[:-1] + chr(ord(text[-1]) + _LAST)
        fits = self._fits
        if len(fits) > 1_000_000:
            fits.clear()
        last = [-1] * (len(text) + 1)
        back = [0] * (len(text) + 1)
        for end, (size, token) in self._automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - size
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = before << 32 | token
                good = fits.get(pair)
                if good is None:
                    good = fits[pair] = self._may_adjoin(before, token)
                if not good:
                    continue
            last[end], back[end] = token, start
        ids, end = [], len(text)
        while end:
            ids.append(last[end])
            end = back[end]
        return ids[::-1]

    def _encode_part(self, part: str) -> bytes:
        """Ids of a part of a text that has no white space."""
        if part in self.special:
            return self.special[part].to_bytes(4, "little")
        if "<|" in part and len(cut := self._special.split(part)) > 1:
            return b"".join(map(self._encode_part, cut))
        known = self._known
        if not part.isascii():
            if not part.isprintable() and any(unicodedata.category(c) == "Cn" for c in part):
                return self._encode_unassigned(part)
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
        pieces = self._pieces.findall(part.lower())
        if len(part) >= LONG_PART:
            return b"".join([np.array(self.encode_word(p), "<u4").tobytes() for p in pieces])
        for piece in pieces:
            if piece not in known:
                known[piece] = np.array(self.encode_word(piece), "<u4").tobytes()
        return b"".join([known[p] for p in pieces])

    def _encode_unassigned(self, part: str) -> bytes:
        """Ids of a part with characters newer than Python's Unicode tables.

        Whether those are letters depends on the Unicode version, so the tokenizers library cuts
        such parts into words.
        """
        cut = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(part))
        ids = [i for symbols, _ in cut for i in self._encode_symbols(symbols)]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if len(text) <= PIECE:
            return self._encode_piece(text)
        ids, start = [], 0
        while start < len(text):
            cut = self._spaces.search(text, start + PIECE)
            end = cut.start() if cut else len(text)
            ids.append(self._encode_piece(text[start:end]))
            start = end
        return b"".join(ids)

    def _encode_piece(self, text: str) -> bytes:
        parts = self._spaces.split(text) if self._separators.search(text) else text.split()
        known = self._known
        if len(known) > KNOWN_PARTS:
            known.clear()
        try:
            return b"".join([known[p] for p in parts])
        except KeyError:
            new = set(parts).difference(known)
            for part in new:
                known[part] = self._encode_part(part)
            ids = b"".join([known[p] for p in parts])
            for part in new:
                if len(part) >= LONG_PART:
                    del known[part]
            return ids

    def decode(self, ids: bytes) -> str:
        """The tokens' strings with single spaces between, as a file without decoder asks."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[str, Codec] = {}


def codec(content: str) -> Codec:
    """The codec for a tokenizer file's path, built once per worker process."""
    if content not in _codecs:
        _codecs[content] = Codec(content)
    return _codecs[content]


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def encode_texts(docs: DataFrame, path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Per document ``row`` (the kept columns), ``ids`` and ``n_tokens``.

    ``ids`` is binary: little-endian unsigned 32-bit integers.  ``path`` is the tokenizer
    file, readable on every executor (default: the one in ``TOKENIZER_DIR``).  Null and
    empty texts have no ids.  Every input row gives one row.
    """
    path = path or tokenizer_file()

    def compute(texts: pa.Array) -> list[pa.Array]:
        encode = codec(path).encode
        ids = [encode(t.as_py() or "") for t in texts]
        return [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]

    return annotate(docs, compute, "ids binary, n_tokens long", keep)


def decode_ids(encoded: DataFrame, path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Per row ``row`` (the kept columns) and ``text``, decoded from binary ``ids``."""
    path = path or tokenizer_file()

    def compute(ids: pa.Array) -> list[pa.Array]:
        decode = codec(path).decode
        return [pa.array([decode(i.as_py() or b"") for i in ids], pa.string())]

    return annotate(encoded, compute, "text string", keep, text="ids")


def round_trip(docs: DataFrame, path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Per document ``row``, ``n_tokens`` and the SHA-256 of its ids and of what they decode to.

    Texts are encoded and decoded in one pass, so neither ids nor decoded texts leave the task.
    """
    path = path or tokenizer_file()

    def compute(texts: pa.Array) -> list[pa.Array]:
        tool, n_tokens, ids_hash, text_hash = codec(path), [], [], []
        for text in texts:
            ids = tool.encode(text.as_py() or "")
            n_tokens.append(len(ids) // 4)
            ids_hash.append(hashlib.sha256(ids).hexdigest())
            text_hash.append(hashlib.sha256(tool.decode(ids).encode()).hexdigest())
        return [pa.array(n_tokens, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())]

    return annotate(docs, compute, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    found = round_trip(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
