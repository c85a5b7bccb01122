import random
import re

from xxhash import xxh64_intdigest

from loglens.llm.components import connected_components
from loglens.llm.simhash import close_fingerprints, drop_near_duplicates, near_duplicate_groups


def plain_print(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    names = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(names[a], names[b])
            if names[a] != low or names[b] != low:
                names[a] = names[b] = low
                changed = True
    return names


def test_groups_match_comparing_every_pair(spark):
    draw = random.Random(3)
    long = " ".join(draw.choices("abcdefgh", k=400))
    texts = [None, "", " \t", "one", "ONE", "a b", "É b\x0bc d", long, long + " z", "q " + long, long * 40]
    rows = [(i + 5, t) for i, t in enumerate(texts)] + [(9, "ONE")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as fingerprint")
    prints = {i: plain_print(t) for i, t in rows}
    names = components(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3])
    got = sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == sorted((i, prints[i], names[i]) for i, _ in rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(names.values()))


def test_index_finds_every_close_pair(spark):
    draw = random.Random(4)
    values = {draw.getrandbits(64) for _ in range(30)}
    for v in list(values):
        for bits in (1, 2, 3, 3, 4):
            values.add(v ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [v - 2**64 if v >> 63 else v for v in values]
    found = {(r.a, r.b) for r in close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}


def test_components_of_a_long_chain_and_no_edges(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 90), (95, 100), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(61)} | {90: 90, 95: 90, 100: 90}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_empty_table_and_null_id(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "x y z 1 2 3")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicate_groups(docs).collect()] == [None, None]


def test_removal_keeps_every_group_whatever_its_ids(spark):
    texts = ["a b c d e", "x y z 1 2 3", "one two three four", "p q r s t u v"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (4, texts[2]), (4, texts[3]), (None, texts[3])]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted(zip(texts, [None, None, 4, 4], strict=True))
