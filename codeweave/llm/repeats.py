"""Runs of words that occur more than once in a corpus, found through anchors.

``later_repeats`` lists every run of ``width`` words whose word sequence also
starts earlier (in a document with a smaller id, or earlier in the same one).
No pair of occurrences is ever formed:

1. Each task hashes short runs at a few *anchor* positions per text.  The anchor
   choice must guarantee that two equal ``width``-word runs share an anchor at the
   same distance from their starts.
2. Anchor hashes are dealt out by hash; each part sorts its own and compares
   neighbours.  A hash that one task sees many times is sent at most twice, so a
   passage shared by a third of all documents loads no single part.
3. Only runs around a shared anchor are extended to ``width`` words and hashed
   again; of every distinct run the earliest occurrence is kept, all others are
   later repeats.  The same rule keeps frequent runs from piling up.

Hashes of step 3 have 64 bits beside the part number, which comes from a second,
independent hash; a false match is negligible at any size because parts stay small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweave.llm.words import (Words, flat_lists, group_lists, run_hashes, split_words, text_slices, whole_runs,
                                 word_hashes)

# Text bytes whose anchors meet in one task; it bounds a task's memory at any corpus size.
BYTES_PER_PART = 16 << 20
_LAST = np.iinfo(np.int64).max

AnchorChoice = Callable[[Words, np.ndarray], np.ndarray]


def with_row_key(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``row_key, id, text, document``: the row as a struct beside a key of its id and text.

    Rows with equal id and text share a key and get equal results; different
    texts under one id are told apart.
    """
    return documents.select(
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("row_key"),
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        F.struct(*[F.col(f"`{name}`") for name in documents.columns if name != text_column]).alias("document"),
    )


def part_count(documents: DataFrame, text_column: str = "text") -> int:
    """How many parts the anchors of these texts are dealt to; counts the texts' bytes."""
    total = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, math.ceil(total / BYTES_PER_PART))


def rank_in_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each run of equal keys."""
    new = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    firsts = np.flatnonzero(new)
    return np.arange(len(sorted_keys)) - np.repeat(firsts, np.diff(np.append(firsts, len(sorted_keys))))


def _anchor_rows(choose: AnchorChoice, anchor_words: int, parts: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            words = split_words(piece.column("text"))
            hashes = word_hashes(words)
            at = choose(words, hashes)
            if not len(at):
                continue
            runs = run_hashes(hashes, anchor_words)[at]
            order = np.argsort(runs, kind="stable")
            settled = np.empty(len(at), bool)
            settled[order] = rank_in_groups(runs[order]) >= 2
            keys = piece.column("row_key").to_numpy()[words.text_of_word()[at]]
            starts = words.position_in_text()[at].astype(np.int32)
            part = ((runs >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            part[settled] = np.flatnonzero(settled) % parts
            prints = runs.astype(np.uint32).view(np.int32)
            for known in (False, True):
                chosen = settled == known
                if chosen.any():
                    found, lists = group_lists(part[chosen], prints[chosen], keys[chosen], starts[chosen])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array(np.full(len(found), known)), *lists],
                        ["part", "settled", "prints", "row_keys", "starts"])
    return rows


def _gather(batches: Iterable[pa.RecordBatch], columns: list[str]) -> list[np.ndarray]:
    """The rows' lists joined into one array per column."""
    got = [[flat_lists(batch.column(name)) for name in columns] for batch in batches if batch.num_rows]
    return [np.concatenate(each) for each in zip(*got)] if got else []


def _shared_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors whose hash another anchor has too, one row each."""
    unsettled = []
    for batch in batches:
        known = batch.filter(batch.column("settled"))
        if known.num_rows:
            yield _rows(row_key=flat_lists(known.column("row_keys")), start=flat_lists(known.column("starts")))
        unsettled.append(batch.filter(pa.compute.invert(batch.column("settled"))))
    columns = _gather(unsettled, ["prints", "row_keys", "starts"])
    if not columns:
        return
    prints, keys, starts = columns
    order = np.argsort(prints, kind="stable")
    equal = prints[order][1:] == prints[order][:-1]
    shared = np.zeros(len(prints), bool)
    shared[order[1:][equal]] = True
    shared[order[:-1][equal]] = True
    yield _rows(row_key=keys[shared], start=starts[shared])


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns.values()], list(columns))


def runs_around(words: Words, bounds_of_lists: np.ndarray, anchors: np.ndarray, width: int, reach: int) -> np.ndarray:
    """Word indexes where a ``width``-word run starts at most ``reach`` words before one of its text's anchors."""
    text = np.repeat(np.arange(len(bounds_of_lists) - 1), np.diff(bounds_of_lists))
    first = words.bounds[text]
    edges = np.zeros(len(words.starts) + 1, np.int32)
    np.add.at(edges, first + np.maximum(anchors - reach, 0), 1)
    np.add.at(edges, first + anchors + 1, -1)
    near = np.cumsum(edges[:-1]) > 0
    whole = whole_runs(words, width)
    return np.flatnonzero(near[: len(whole)] & whole)


def list_bounds(column: pa.Array) -> np.ndarray:
    lengths = pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _earliest(runs: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each occurrence the index of its run's earliest one, and whether it is later than that."""
    order = np.lexsort((starts, ids, runs))
    leader = np.empty(len(runs), np.int64)
    leader[order] = order[np.arange(len(runs)) - rank_in_groups(runs[order])]
    return leader, (ids != ids[leader]) | (starts != starts[leader])


def _run_rows(width: int, reach: int, parts: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            words = split_words(piece.column("text"))
            anchors = piece.column("anchors")
            at = runs_around(words, list_bounds(anchors), flat_lists(anchors), width, reach)
            if not len(at):
                continue
            runs = run_hashes(word_hashes(words), width)[at]
            part = (run_hashes(word_hashes(words, seed=1), width)[at] % np.uint64(parts)).astype(np.int32)
            text = words.text_of_word()[at]
            keys = piece.column("row_key").to_numpy()[text]
            ids = pa.compute.fill_null(piece.column("id"), _LAST).to_numpy()[text]
            starts = words.position_in_text()[at].astype(np.int32)
            leader, later = _earliest(runs, ids, starts)
            part[later] = np.flatnonzero(later) % parts
            for settled in (False, True):
                chosen = later == settled
                if chosen.any():
                    found, lists = group_lists(part[chosen], runs[chosen].view(np.int64), keys[chosen], ids[chosen],
                                               starts[chosen], ids[leader[chosen]], starts[leader[chosen]])
                    lists[4:] = lists[4:] if settled else [pa.nulls(len(found), each.type) for each in lists[4:]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), *lists],
                        ["part", "runs", "row_keys", "ids", "starts", "first_ids", "first_starts"])
    return rows


def _later_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_rows = []
    for batch in batches:
        settled = pa.compute.is_valid(batch.column("first_ids"))
        known = batch.filter(settled)
        if known.num_rows:
            yield _rows(row_key=flat_lists(known.column("row_keys")), start=flat_lists(known.column("starts")),
                        first_id=flat_lists(known.column("first_ids")), first_start=flat_lists(known.column("first_starts")))
        open_rows.append(batch.filter(pa.compute.invert(settled)))
    columns = _gather(open_rows, ["runs", "row_keys", "ids", "starts"])
    if columns:
        runs, keys, ids, starts = columns
        leader, later = _earliest(runs, ids, starts)
        leader = leader[later]
        yield _rows(row_key=keys[later], start=starts[later], first_id=ids[leader], first_start=starts[leader])


def later_repeats(keyed: DataFrame, width: int, choose: AnchorChoice, anchor_words: int, parts: int) -> DataFrame:
    """``row_key, starts, first_ids, first_starts``: per row the runs of ``width`` words that also start earlier.

    ``keyed`` comes from ``with_row_key``; ``choose(words, hashes)`` returns the word
    indexes of the anchors, each followed by ``anchor_words`` words of its text.  A
    null id counts as the largest.  ``first_*`` name an earlier occurrence of each run.

    The texts are shuffled once: joins on ``row_key`` read all of ``keyed``'s columns,
    here and in callers, so that Spark reuses the same exchange for each of them.
    """
    anchors = (
        keyed.select("row_key", "text")
        .mapInArrow(_anchor_rows(choose, anchor_words, parts),
                    "part int, settled boolean, prints array<int>, row_keys array<long>, starts array<int>")
        .repartitionById(parts, F.col("part"))
        .mapInArrow(_shared_anchors, "row_key long, start int")
    )
    return repeats_around(keyed, anchors, width, width - anchor_words, parts)


def repeats_around(keyed: DataFrame, anchors: DataFrame, width: int, reach: int, parts: int) -> DataFrame:
    """The result of ``later_repeats``, for runs that start at most ``reach`` words before an anchor.

    ``anchors`` has the columns ``row_key`` and ``start``, the anchor's word in its text.
    """
    anchors = anchors.groupBy("row_key").agg(F.collect_list("start").alias("anchors"))
    return (
        keyed.repartition("row_key").join(anchors.hint("shuffle_hash"), "row_key")
        .mapInArrow(_run_rows(width, reach, parts),
                    "part int, runs array<long>, row_keys array<long>, ids array<long>, starts array<int>, "
                    "first_ids array<long>, first_starts array<int>")
        .repartitionById(parts, F.col("part"))
        .mapInArrow(_later_runs, "row_key long, start int, first_id long, first_start int")
        .groupBy("row_key").agg(*[F.collect_list(name).alias(f"{name}s") for name in ("start", "first_id", "first_start")])
    )
