"""Repeated runs and passages against a brute-force search over all windows."""

import hashlib
import random

import pyarrow as pa

from codeweave.llm import substrings, suffixes


def corpus(seed=1, documents=60):
    """Made-up documents that share passages at all offsets."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") * rng.randint(1, 12)
    passages = [[word() for _ in range(rng.randint(15, 90))] for _ in range(6)]
    rows = []
    for i in range(documents):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [word() for _ in range(rng.randint(0, 30))]
            passage = rng.choice(passages)
            low = rng.randint(0, 10)
            words += passage[low: low + rng.randint(10, 90)]
        rows.append((i, " ".join(words)))
    return rows


def repeated_words(rows, width):
    seen, covered = {}, {}
    for doc_id, text in sorted((i, t) for i, t in rows if i is not None):
        words = (text or "").encode().split()
        for start in range(len(words) - width + 1):
            first = seen.setdefault(tuple(words[start: start + width]), (doc_id, start))
            if first != (doc_id, start):
                covered.setdefault(doc_id, set()).update(range(start, start + width))
    return covered


def test_removal_equals_brute_force(spark):
    rows = corpus()
    got = {r.doc_id: r for r in substrings.removal_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    covered = repeated_words(rows, 20)
    assert covered
    for doc_id, text in rows:
        words = text.encode().split()
        kept = [word for i, word in enumerate(words) if i not in covered.get(doc_id, ())]
        result = got[doc_id]
        assert (result.n_words, result.n_removed) == (len(words), len(words) - len(kept))
        assert result.kept_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()


def test_passages_equal_brute_force(spark):
    rows = corpus(2)
    texts = {i: t.split() for i, t in rows}
    got = {}
    for r in suffixes.passage_report(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r.n_words >= 50 and (r.first_doc_id, r.first_start_word) < (r.doc_id, r.start_word)
        assert (texts[r.doc_id][r.start_word: r.start_word + r.n_words]
                == texts[r.first_doc_id][r.first_start_word: r.first_start_word + r.n_words])
        got.setdefault(r.doc_id, set()).update(range(r.start_word, r.start_word + r.n_words))
    assert got == repeated_words(rows, 50) != {}


def test_odd_rows(spark, odd_documents):
    rows = substrings.drop_repeated_runs(odd_documents).select("document.*", "text", "n_words", "n_removed").collect()
    assert len(rows) == odd_documents.count()
    removed = {r.doc_id: r.n_removed for r in rows}
    assert removed[1] == 0 and removed[2] == 22 and removed[10] == 23 and removed[6] == 0 and removed[8] == 4999
    by_id = {r.doc_id: r for r in rows}
    assert by_id[3].text is None and by_id[2].text == "delta" and by_id[4].n_words == 0 and by_id[1].score == 7
    assert substrings.removal_report(odd_documents.limit(0)).count() == 0
    assert {r.doc_id for r in suffixes.passage_report(odd_documents).collect()} == {8}
    assert suffixes.passage_report(odd_documents.limit(0)).count() == 0


def test_sorted_suffixes_are_compared_across_batches():
    """Neighbours count wherever the batches of a sorted range are cut; known shared ones are always kept."""
    rows = [(b"aa", False), (b"ab", False), (b"ab", False), (b"ab", False), (b"b", True), (b"ca", False), (b"cb", False), (b"cb", False)]
    table = pa.table({"suffix": [r[0] for r in rows], "shared": [r[1] for r in rows],
                      "row_key": range(len(rows)), "start": pa.array(range(len(rows)), pa.int32())})
    for size in (1, 2, 3, 8):
        found = pa.Table.from_batches(suffixes._like_neighbours(table.to_batches(max_chunksize=size)))
        assert found.column("row_key").to_pylist() == [1, 2, 3, 4, 6, 7]
    assert list(suffixes._like_neighbours([])) == []
