"""The whole corpus pipeline on documents made up for the test, run from another folder."""

import os
import random
import subprocess
import sys
import tempfile
from collections import defaultdict

import corpus_pipeline
from tokenizers import Tokenizer

ROOT = os.path.dirname(os.path.abspath(corpus_pipeline.__file__))


def _tables(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(3, 9))) for _ in range(400)]

    def text(size):
        return " ".join(rng.choice(words) for _ in range(size))

    item, shared = text(30), text(60)
    texts = {i: text(40) for i in range(300)}
    texts |= {i: texts[i] + " grubling" for i in range(0, 120, 3)}  # an insult invented for the test
    texts |= {400: text(50) + " " + item, 401: text(50) + " " + shared, 402: text(50) + " " + shared, 403: None, 404: "", 405: text(5000)}
    rows = [(i, body, "en", "src", None if body is None else len(body)) for i, body in texts.items()]
    rows += [(406, texts[301 - 2], "en", "src", 1), rows[1], (None, text(45), None, None, None)]
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("grubling" in texts[i])) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, shared


def test_pipeline_returns_sequences_that_can_be_written(spark):
    folder, texts, shared = _tables(spark)
    rows = corpus_pipeline.run(spark, folder).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, r.ids))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048
    toxic = {i for i, text in texts.items() if text and "grubling" in text}
    assert not toxic & documents.keys() and 400 not in documents
    gone = {i for i in range(300) if i not in toxic} - documents.keys()
    assert gone <= {299} and len(documents.keys() & {299, 406}) == 1 and None in documents
    assert len([1 for r in rows if r.doc_id == 1]) == 1
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    def ids(i):
        return [token for _, part in sorted(documents[i]) for token in part]

    kept = {1: texts[1], 401: texts[401], 402: texts[402].removesuffix(" " + shared), 405: texts[405]}
    for i, text in kept.items():
        assert ids(i) == [*tokenizer.encode(text, add_special_tokens=False).ids, 0], i


def test_workers_find_the_library_from_any_folder():
    code = f"""
import sys
sys.path.insert(0, {ROOT!r})
from codeweave.llm import queries
from codeweave.session import local_session
spark = local_session(2)
print(queries.url_verdicts(spark, {os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")!r}).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tempfile.mkdtemp(), env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0 and int(done.stdout.split()[-1]) > 0, done.stderr[-2000:]
