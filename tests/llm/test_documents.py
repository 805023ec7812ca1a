"""Licences, toxicity, decontamination, packing and URL rules on rows made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from codeweave.llm import decontamination, licenses, packing, toxicity, url_rules

COMMON = "the house stands near a quiet river and every morning people walk along its green bank with their dogs".split()


def test_known_licenses_match_their_variants(spark):
    assert all(__import__("re").search(licenses.CUE, text) for texts in licenses.KNOWN_TEXTS.values() for text in texts)
    mit = "\n\n".join(licenses.KNOWN_TEXTS["MIT"][:1])
    rows = [(1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(" ", "  ")), (2, "Some text.\nreleased under the MIT Licence"),
            (3, "No licence here, just the word."), (4, None), (5, ""), (5, ""), (6, "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.")]
    got = {r.doc_id: (r.licenses, r.scopes) for r in licenses.license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (["MIT"], ["text"]), 2: (["MIT"], ["line"]), 3: ([], []), 4: ([], []), 5: ([], []),
                   6: (["CC-BY-NC-4.0", "MIT"], ["line", "line"])}


def test_licenses_as_they_are_laid_out(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    texts = {name.removesuffix(".txt"): open(os.path.join(folder, name), encoding="utf-8").read() for name in sorted(os.listdir(folder))}
    cases = [(text, [name], ["text"]) for name, text in texts.items()]
    cases += [("A tool made up for the test.\n\n" + text + "\n\nThanks for reading.", [name], None) for name, text in texts.items() if not name.startswith(("GPL", "LGPL-2"))]
    apache = texts["Apache-2.0"]
    header = apache[apache.index("   Copyright [yyyy]"):].replace("[yyyy] [name of copyright owner]", "2021 Somebody")
    cases.append(("/*\n" + "".join(f" *{line}\n" for line in header.splitlines()) + " */\nint main() { return 0; }", ["Apache-2.0"], ["paragraph"]))
    cases.append((header, ["Apache-2.0"], ["text"]))
    gpl = texts["GPL-3.0-only"]
    notice = gpl[gpl.index("    This program is free software"): gpl.index("Also add information on how to contact")]
    cases.append((notice, ["GPL-3.0-or-later"], ["paragraph"]))
    cases.append((notice.replace("GNU General", "GNU Affero General"), ["AGPL-3.0-or-later"], ["paragraph"]))
    spaced = texts["BSD-3-Clause"].replace("\n2. ", "\n\n* ").replace("\n3. ", "\n\n* ").replace("\n1. ", "\n\n* ").replace("the University", "Example Inc.")
    cases.append(("Read me\n\n" + spaced, ["BSD-3-Clause"], ["paragraph"]))
    cases.append(("Copyright Some Body\n(c) Some Body\n" + texts["ISC"], ["ISC"], ["text"]))
    rows = [(i, case[0]) for i, case in enumerate(cases)]
    got = {r.doc_id: (r.licenses, r.scopes) for r in licenses.license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (text, names, scopes) in enumerate(cases):
        assert got[i][0] == names and scopes in (None, got[i][1]), (got[i], names, text[:300])


def test_clause_grammar_weighs_context():
    insult = ("insult", 4.0)
    plain = toxicity.clause_score([insult])
    assert toxicity.clause_score([("target", 0), insult]) > plain > toxicity.clause_score([("report", 0), insult])
    assert plain > toxicity.clause_score([("negation", 0), insult]) > 0
    assert toxicity.clause_score([("threat", 0)]) == 0 < toxicity.clause_score([("threat", 0), ("target", 0)])
    assert toxicity.clause_score([("negation", 0), ("threat", 0)]) == 0


def test_toxicity_on_held_out_documents(spark, odd_documents):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(COMMON) + rng.choice(["", "s", "ly"]) for _ in range(30)]
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(30)] = "grubling"  # an insult invented for the test
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels + [(5000, 1), (None, 1)], "doc_id long, toxic int")
    held_out = [r for r in toxicity.score_report(documents, marks).collect() if r.held_out]
    assert {r.doc_id for r in held_out} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in held_out)
    odd = toxicity.score_report(odd_documents, marks).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.drop_toxic(odd_documents, marks.limit(0)).columns == odd_documents.columns


def test_scores_do_not_depend_on_batch_sizes(spark):
    rng = random.Random(7)
    rows = [(i, " ".join([rng.choice(COMMON) for _ in range(12)] + ["grubling"] * (i % 3 == 0) + ["table"] * (i % 2))) for i in range(200)]
    documents = spark.createDataFrame(rows + [(500, rows[0][1])], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(500, 0)], "doc_id long, toxic int")
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, scores = spark.conf.get(name), []
    for size in ("1", "7", "10000"):
        spark.conf.set(name, size)
        scores.append({r.doc_id: round(r.score, 9) for r in toxicity.score(documents, toxicity.train(documents, marks)).select("document.doc_id", "score").collect()})
    spark.conf.set(name, before)
    assert scores[0] == scores[1] == scores[2] and scores[0][0] > 0.5 > scores[0][1]


def test_short_benchmark_items_must_occur_unedited(spark):
    documents = spark.createDataFrame([(1, "It says: Too short!"), (2, "too very short"), (3, "one")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "too short"), (None, "ONE"), (8, "..."), (9, "a b c d")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()} == {(1, 7), (3, None)}
    assert decontamination.drop_contaminated(documents, benchmark).count() == 3
    assert decontamination.drop_contaminated(documents, benchmark, least_words=2).count() == 2


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edited_benchmark_items_are_found(spark, odd_documents):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 50)))) for i in range(40)]
    rows = []
    for i, text in items:
        words = text.split()
        for at in rng.sample(range(len(words)), len(words) // 6):
            words[at] = rng.choice(["", word(), words[at] + " " + word()])
        assert edit_distance(text.split(), " ".join(words).split()) <= len(text.split()) * decontamination.MAX_EDITS
        rows.append((i, " ".join([word() for _ in range(rng.randint(0, 80))] + [" ".join(words).upper() + "."] + [word() for _ in range(60)])))
        rows.append((1000 + i, " ".join(word() for _ in range(200))))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items + [(99, None), (98, ""), (97, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, benchmark).collect()} == {(i, i) for i in range(40)}
    assert decontamination.drop_contaminated(documents, benchmark).count() == 40
    assert decontamination.drop_contaminated(odd_documents, benchmark).count() == odd_documents.count()
    assert decontamination.find_leaks(odd_documents, benchmark.limit(0)).count() == 0


def test_edits_at_any_place_are_found():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 9)))
    for size in (*range(5, 26), 40, 59):
        texts = [" ".join(word() for _ in range(size)) for _ in range(30)]
        items, most = decontamination.index_items(list(range(30)), texts), size // 5
        documents = []
        for i, text in enumerate(texts):
            words = text.split()
            longest = sorted(range(size), key=lambda at: -len(words[at]))[:most]
            places = (longest, range(most), range(size - most, size), range(size // most // 2, size, -(-size // most)))[i % 4]
            for at in places:
                words[at] = ("", "changed", words[at] + " added")[rng.randrange(3)]
            documents.append(" ".join([word() for _ in range(rng.randint(0, 9))] + words + [word() for _ in range(rng.randint(0, 9))]))
        text, owner, *_ = decontamination._leaks(pa.array(documents), items)
        assert list(zip(text.tolist(), owner.tolist())) == [(i, i) for i in range(30)], size


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_tokens_equal_whole_texts(tokenizer):
    plain, words = Tokenizer.from_file(tokenizer), packing.WordTokens(tokenizer)
    for text in ("It's 3.5%, isn't it? (YES...) ÀÉ naïve ΣΑΣ. İstanbul ½. é.", "a,b,, c.. 12. .. , <|endoftext|> x<|startoftext|>.", "", " \n ", "don't. 's 'S.,", "x" * 300 + ".",
                 "a\x1fb", "\x1c a\x1d\x1e. \x1f\x85b\u2003c\x0bd\u00a0e\x1f"):
        ids = np.frombuffer(b"".join(map(words.__getitem__, packing.split_text(text))), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids, text


def test_packing_is_whole_gapless_and_tight(spark, odd_documents, tokenizer):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(COMMON) for _ in range(rng.choice([3, 200, 900, 5000])))) for i in range(120)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").union(odd_documents.select("doc_id", "text"))
    placed = packing.pack_documents(documents, tokenizer).collect()
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    total = sum(r.length for r in placed)
    assert len(sequences) <= 1.05 * total / packing.SEQUENCE_TOKENS + 1
    plain = Tokenizer.from_file(tokenizer)
    for doc_id, text in rows:
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in placed if r.doc_id == doc_id and r.piece * 2048 < len(ids))
        expected = [(k, s, len(ids[s: s + 2048]), zlib.crc32(ids[s: s + 2048].tobytes())) for k, s in enumerate(range(0, len(ids), 2048))]
        assert set(expected) <= set(pieces)
    assert packing.pack_documents(documents.limit(0), tokenizer).count() == 0


def test_url_rules(spark):
    cases = {
        "https://a.example.net/en/x?q=1": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://EXAMPLE.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://x.org/fr/#a": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.org/FR/": ("x.org", "/FR/", None, "allow"),
        "http://casino-win.example.com/en/": ("casino-win.example.com", "/en/", None, "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "no-scheme.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = list(enumerate(cases))
    pages = spark.createDataFrame([(i, url, "h") for i, url in rows], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.url_report(pages).collect()}
    assert got == {i: cases[url] for i, url in rows}
    assert url_rules.url_report(pages.limit(0)).count() == 0
