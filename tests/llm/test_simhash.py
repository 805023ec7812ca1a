"""Fingerprints and groups against direct definitions."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from codeweave.llm import simhash
from codeweave.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[i: i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values):
    """Smallest reachable position of each value, by comparing all pairs."""
    values = np.array(values, np.uint64)
    root = np.arange(len(values))
    while True:
        new = np.array([root[np.bitwise_count(values ^ value) <= 3].min() for value in values])
        if (new == root).all():
            return root.tolist()
        root = new


def test_anchors_of_near_fingerprints_meet():
    rng = random.Random(3)
    for _ in range(300):
        value = rng.getrandbits(64)
        other = value
        for bit in rng.sample(range(64), rng.randint(0, 3)):
            other ^= 1 << bit
        owners, anchors = simhash.anchors_of(np.array([value, other], np.uint64).view(np.int64))
        assert set(anchors[owners == 0]) & set(anchors[owners == 1])


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.randint(0, 60))) for _ in range(40)]
    for text in texts[:20]:
        words = text.split()
        for _ in range(5):
            texts.append(" ".join(words + ["tail"] * rng.randint(0, 1)))
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in simhash.fingerprint_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = [plain_fingerprint(text) for text in texts]
    assert [int(got[i].fingerprint, 16) for i, _ in rows] == expected
    assert [got[i].component_id for i, _ in rows] == groups(expected)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_odd_rows(spark, odd_documents):
    rows = simhash.fingerprint_report(odd_documents).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == odd_documents.count() and found[3].fingerprint == "0" * 16
    assert found[4].component_id == found[5].component_id == 3 and found[9].component_id == 6 and found[10].component_id == 2
    kept = [r.doc_id for r in simhash.keep_one_per_group(odd_documents).collect()]
    assert 9 not in kept and 10 not in kept and {1, 2, 3, 6, 8, None} <= set(kept)
    assert simhash.fingerprint_report(odd_documents.limit(0)).count() == 0


def test_one_row_stays_of_each_group(spark):
    rows = [(1, "one text that is stored twice"), (1, "one text that is stored twice"), (None, "text without any id"), (None, "text without any id"),
            (None, "a near copy of a known text"), (7, "a near copy of a known text"), (5, "a near copy of a known text"), (1, "other words under a used id")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, "one text that is stored twice"), (None, "text without any id"), (5, "a near copy of a known text"), (1, "other words under a used id")], key=str)
