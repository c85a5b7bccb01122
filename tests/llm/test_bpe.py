import os
import random

import pytest
from tokenizers import Tokenizer

from loglens.llm.bpe import Codec, decode_ids, encode_texts, tokenizer_file

ODD = [None, "", " ", "a", "Σ ΑΣ", "é é", "<|endoftext|>x <|", "it's 1234!!?", "日本語 ok", "\x1c a\x1db", "ab" * 3000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def test_ids_and_decoded_text_equal_the_library(spark, library, sf_small):
    texts = ODD + [r.text for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode_texts(docs, keep=["doc_id"]).selectExpr("row.doc_id", "ids", "n_tokens")
    decoded = {r.row.doc_id: r.text for r in decode_ids(encoded, keep=["doc_id"]).collect()}
    for row in encoded.collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.n_tokens == len(ids)
        assert decoded[row.doc_id] == library.decode(ids, skip_special_tokens=False)


def test_random_pieces(library):
    codec, draw = Codec(tokenizer_file()), random.Random(5)
    parts = ["ab", "the", "in'", "'s", "AA", "aaa", " ", "1", "é", "Σ", "<|endoftext|>", "!!", "...", "\n", " "]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        got = codec.encode(text)
        assert got == b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids)


def test_every_character_and_a_long_text(library):
    """Letters of any Unicode version are cut into words as the library cuts them."""
    codec = Codec(tokenizer_file())
    letters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{c}1b{c} " for c in letters[i : i + 50]) for i in range(0, 0x32000, 50)]
    texts.append("one two\u3000é\x1c three " * 200_000)
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert codec.encode(text) == b"".join(i.to_bytes(4, "little") for i in expected.ids)


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
