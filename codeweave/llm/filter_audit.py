"""How document filters overlap: what every filter removes in every order of use.

Each document is tested against all filters once.  Per part of the corpus the
documents are then counted by which filters they fail, a tensor with one axis of
length two (pass, fail) for each filter.  What a filter removes after others is a
contraction of that tensor: along each axis either the passing half, the failing half
or both are taken.  So all orders cost no further pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweave.llm.words import split_words, text_slices, word_hashes

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"
# The filters by letter.  E, identical to an earlier text, needs the whole table and is added in filter_counts.
FILTERS = "ABCDE"
MEASURES = ("documents", "good", "toxic")

_CAPITAL, _SYMBOL = np.zeros(256, np.int64), np.zeros(256, np.int64)
_CAPITAL[ord("A"): ord("Z") + 1] = 1
_SYMBOL[list(SYMBOLS)] = 1
PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])


def _text_failures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text the filters A (short), B (repeats few words), C (capitals) and D (symbols) that it fails, as bits."""
    for batch in text_slices(batches):
        texts = pc.fill_null(batch.column("text"), "")
        words = split_words(texts)
        hashes = word_hashes(words)
        count = np.diff(words.bounds)
        distinct = np.array([len(np.unique(hashes[low:high])) for low, high in zip(words.bounds, words.bounds[1:])], np.int64)
        ends = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64))
        capitals, symbols = (np.diff(np.append(0, np.cumsum(kind[words.data]))[ends]) for kind in (_CAPITAL, _SYMBOL))
        failed = (
            count < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * count,
            100 * capitals > MOST_CAPITALS_PERCENT * pc.utf8_length(texts).to_numpy(zero_copy_only=False), symbols > 0)
        bits = sum(f.astype(np.int32) << i for i, f in enumerate(failed))
        digests = pa.array([sha256(text.as_buffer()).digest() for text in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), digests, pa.array(bits)], ["doc_id", "part", "digest", "failures"])


def filter_counts(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``part, failures, documents, good, toxic``: documents by the set of filters they fail, as bits from A on.

    A null text counts as empty, a null part as the empty string.  Rows that share an
    id are not earlier than each other, and a row without an id is neither earlier nor
    later than any.  ``good`` and ``toxic`` count documents with a label row that says so.
    """
    facts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(part, F.lit("")).alias("part"), "text").mapInArrow(
        _text_failures, "doc_id long, part string, digest binary, failures int")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Equal rows are counted before anything meets by digest, so a text with very many copies costs no more than others.
    kind = ["digest", "part", "failures", "good", "toxic"]
    rows = facts.join(marks, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    kinds = rows.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"), F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_unknown"))
    first = kinds.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.collect_list(F.struct("part", "failures", "good", "toxic", "n", "doc_id", "n_first", "n_unknown")).alias("kinds"))
    each = first.select("first", F.inline("kinds"))
    unique = F.col("n_unknown") + F.when(F.col("doc_id") == F.col("first"), F.col("n_first")).otherwise(0)
    split = each.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("failures"), unique.alias("n")),
        F.struct((F.col("failures") + (1 << FILTERS.index("E"))).alias("failures"), (F.col("n") - unique).alias("n")))))
    return split.groupBy("part", "failures").agg(
        F.sum("n").alias("documents"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def contract(tensor: np.ndarray, failing: str = "", passing: str = "") -> np.ndarray:
    """Sums over the cells that fail and pass the named filters; the last five axes of ``tensor`` are the filters'."""
    chosen = [FAIL if name in failing else PASS if name in passing else ALL for name in FILTERS]
    return np.einsum("...abcde,a,b,c,d,e->...", tensor, *chosen)


def audit(tensor: np.ndarray) -> Iterator[tuple[str, int, dict[str, np.ndarray]]]:
    """For each order and step its numbers; ``tensor`` has the axes measure, part and one per filter."""
    removed = {}

    def removes(name: str, before: str) -> np.ndarray:
        key = name, "".join(sorted(before))
        if key not in removed:
            removed[key] = contract(tensor, name, before)
        return removed[key]

    orders = ["".join(order) for order in permutations(FILTERS)]
    shapley = {name: sum(removes(name, order[: order.index(name)])[0] for order in orders) for name in FILTERS}
    fails = {name: contract(tensor[0], name) for name in FILTERS}
    alone = {name: contract(tensor[0], name, FILTERS.replace(name, "")) for name in FILTERS}
    for order in orders:
        for step, name in enumerate(order, 1):
            gone, good, toxic = removes(name, order[: step - 1])
            yield order, step, {
                "kept": contract(tensor[0], "", order[:step]), "removed": gone, "redundant": fails[name] - gone,
                "unique_fails": alone[name], "good_lost": good, "toxic_lost": toxic, "shapley": shapley[name]}


NUMBERS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _audit_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        tensor = np.zeros((len(MEASURES), batch.num_rows, 1 << len(FILTERS)), np.int64)
        cells = batch.column("cells")
        owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(cells).to_numpy())
        flat = cells.flatten()
        for i, measure in enumerate(MEASURES):
            tensor[i, owner, flat.field("failures").to_numpy()] = flat.field(measure).to_numpy()
        # the lowest bit, filter A, is the last axis of the reshaped tensor
        tensor = tensor.reshape(len(MEASURES), batch.num_rows, *[2] * len(FILTERS)).transpose(0, 1, *range(len(FILTERS) + 1, 1, -1))
        for order, step, numbers in audit(tensor):
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), pa.array([order] * batch.num_rows), pa.array([step] * batch.num_rows, pa.int32()),
                 *(pa.array(numbers[name]) for name in NUMBERS)], ["part", "filter_order", "step", *NUMBERS])


def audit_report(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row per part, order of the five filters and step, zeros included.

    Of the part's documents: ``kept`` after the step; ``removed`` by it; ``redundant``,
    failing its filter but removed before; ``unique_fails``, failing no other filter;
    ``good_lost`` and ``toxic_lost``, removed by it with such a label; and ``shapley``, what
    its filter removes summed over all orders.  An empty table has no parts and no rows.
    """
    counts = filter_counts(documents, labels, part)
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failures", *MEASURES)).alias("cells"))
    numbers = ", ".join(f"{name} long" for name in NUMBERS)
    return parts.mapInArrow(_audit_parts, f"part string, filter_order string, step int, {numbers}")
