"""Near-duplicate documents by 64-bit SimHash fingerprints and a covering code.

Fingerprints that differ in at most three bits differ in at most one bit of their
upper or lower half.  The codewords of the Hamming code of length 31 cover all
31-bit words with radius 1; they serve as anchors.  A fingerprint is sent to every
anchor within radius + 1 = 2 of its half (16 at most), so two fingerprints that are
one bit apart there always meet at the anchor nearest to either, and only
fingerprints at the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from codeweave.llm.components import connected_components, smallest_reachable
from codeweave.plans.stage import materialize

SEED = 42
MAX_BITS = 3
CODE_LENGTH = 31
# Fingerprints whose anchors meet in one task (32 rows each).
FINGERPRINTS_PER_PART = 50_000
_NEIGHBOURS = 8


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: a bit is set if over half the shingles' XXH64 hashes have it."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    shingles = [joined[low: high - 1] for low, high in zip(starts, ends[min(shingle_words, len(words)) - 1:])]
    hashes = np.array(list(map(xxh64_intdigest, shingles, repeat(SEED))), "<u8")
    bits = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 1 << 16):
        unpacked = np.unpackbits(hashes[block: block + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        bits += unpacked.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, fingerprint`` of every document; a null or empty text has fingerprint 0."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                found = [fingerprint(text.as_py(), shingle_words) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])
    chosen = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(rows, "id long, fingerprint long")


def _flips_by_syndrome() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the flips of at most two of 31 bits that lead to a codeword."""
    flips = np.zeros((CODE_LENGTH + 1, 16), np.int64)
    used = np.zeros((CODE_LENGTH + 1, 16), bool)
    bit = lambda position: 1 << (position - 1)
    used[0, 0] = True
    for syndrome in range(1, CODE_LENGTH + 1):
        pairs = [bit(i) | bit(i ^ syndrome) for i in range(1, CODE_LENGTH + 1) if i < i ^ syndrome and i != syndrome]
        flips[syndrome], used[syndrome] = [bit(syndrome), *pairs], True
    return flips, used


def anchors_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(index of value, anchor)`` for all anchors of both halves of every fingerprint."""
    flips, used = _flips_by_syndrome()
    owners, anchors = [], []
    for half in (0, 1):
        word = (values >> (32 * half)) & ((1 << CODE_LENGTH) - 1)
        syndrome = np.zeros(len(values), np.int64)
        for position in range(1, CODE_LENGTH + 1):
            syndrome ^= position * ((word >> (position - 1)) & 1)
        found = used[syndrome]
        owners.append(np.nonzero(found)[0])
        anchors.append((word[:, None] ^ flips[syndrome])[found] | (half << CODE_LENGTH))
    return np.concatenate(owners), np.concatenate(anchors)


def _anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("fingerprint").to_numpy()
        owners, anchors = anchors_of(values)
        yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(values[owners])], ["anchor", "fingerprint"])


def _near(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)) <= MAX_BITS


def _spanning_links(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of one anchor that a chain of near ones connects."""
    rest, left, right = values, [], []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            value = queue.pop()
            close = _near(rest, value)
            if close.any():
                left.append(np.full(np.count_nonzero(close), value))
                right.append(rest[close])
                queue.extend(rest[close])
                rest = rest[~close]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links_at_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints per anchor; report each linked one with the smallest it reaches here."""
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    anchors = np.concatenate([part.column("anchor").to_numpy() for part in parts])
    values = np.concatenate([part.column("fingerprint").to_numpy() for part in parts])
    order = np.lexsort((values, anchors))
    anchors, values = anchors[order], values[order]
    firsts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    sizes = np.diff(np.append(firsts, len(anchors)))
    left, right = [], []
    small = np.repeat(sizes <= _NEIGHBOURS + 1, sizes)
    for step in range(1, _NEIGHBOURS + 1):
        pair = (anchors[step:] == anchors[:-step]) & small[step:] & _near(values[step:], values[:-step])
        left.append(values[:-step][pair])
        right.append(values[step:][pair])
    for first, size in zip(firsts[sizes > _NEIGHBOURS + 1], sizes[sizes > _NEIGHBOURS + 1]):
        for ends, found in zip((left, right), _spanning_links(values[first: first + size])):
            ends.append(found)
    nodes, roots = smallest_reachable(np.concatenate(left), np.concatenate(right))
    linked = nodes != roots
    yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(roots[linked])], ["a", "b"])


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, fingerprint, component_id`` for every document.

    Documents are linked if their fingerprints differ in at most three bits;
    ``component_id`` is the smallest id reachable over links, the own one included.
    Equal fingerprints are grouped first, so copies are never compared with each other.
    Null and empty texts have fingerprint 0 and are linked like any other; null ids
    do not count as the smallest unless a component has no other.
    """
    marked = materialize(fingerprints(documents, shingle_words, id_column, text_column), "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(partitions, classes.count() // FINGERPRINTS_PER_PART + 1)
    links = (classes.select("fingerprint").mapInArrow(_anchor_rows, "anchor long, fingerprint long")
             .repartition(parts, "anchor").mapInArrow(_links_at_anchors, "a long, b long"))
    roots = connected_components(links)
    classes = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    least = classes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return marked.join(classes.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "id", "fingerprint", "component_id")


def fingerprint_report(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (16 hexadecimal digits) ``, component_id`` for every document."""
    return near_duplicate_groups(documents).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """One row of each group: the one with the smallest id, or any of them if ids repeat or are missing.

    Rows are told apart by a key of their own, written before they are grouped, so that
    repeated rows and rows without an id are reduced like all others.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in documents.columns])
    keyed = materialize(documents.select(F.monotonically_increasing_id().alias("row_key"), row.alias("document")), "keyed-documents")
    texts = keyed.select("row_key", F.col("document.text").alias("text"))
    groups = near_duplicate_groups(texts, id_column="row_key").select(F.col("id").alias("row_key"), "component_id")
    doc_id = F.col("document.doc_id")
    order = F.struct(doc_id.isNull().alias("unknown"), doc_id.alias("doc_id"), F.col("row_key"))
    kept = keyed.select("row_key", order.alias("order")).join(groups, "row_key").groupBy("component_id").agg(F.min("order").alias("order"))
    return keyed.join(kept.select("order.row_key"), "row_key", "left_semi").select("document.*")
