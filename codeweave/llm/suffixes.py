"""Passages that occur in several places, by a sparse suffix array.

A suffix is all that follows some word of a text.  Only suffixes that start at a
*minimiser* are kept: the position whose ``SEED_WORDS``-word hash is the smallest of
a window of neighbours.  The choice depends on the words alone, so two copies of a
passage keep the same positions.

The kept suffixes of all texts are sorted, range by range, and each is compared with
its neighbours.  For the order a word counts as one letter, four bits of its hash, and a
suffix as its first letters: equal passages always lie side by side, and the few that
only seem equal drop out in the next step.  Matches are then extended to the left and
right, word by word, and joined to maximal passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweave.llm.repeats import list_bounds, part_count, rank_in_groups, repeats_around, with_row_key
from codeweave.llm.words import Words, flat_lists, run_hashes, split_words, text_slices, whole_runs, word_hashes

SEED_WORDS = 8
SPAN_SCHEMA = "id long, start int, n_words int, first_id long, first_start int"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _minimisers(window: int, suffix_words: int):
    """Positions with the smallest seed hash of some ``window`` neighbours, ties included."""
    def choose(words: Words, hashes: np.ndarray) -> np.ndarray:
        seeds = run_hashes(hashes, SEED_WORDS)
        if len(seeds) < window:
            return np.zeros(0, np.int64)
        least = _sliding(seeds, window, np.minimum)
        least[~whole_runs(words, window + SEED_WORDS - 1)] = 0
        around = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)])
        chosen = _sliding(around, window, np.maximum) == seeds
        whole = whole_runs(words, suffix_words)
        return np.flatnonzero(chosen[: len(whole)] & whole)
    return choose


def _byte_strings(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix of bytes."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _suffix_rows(window: int, suffix_words: int):
    """The kept suffixes of every text.

    Of suffixes that begin alike in one slice of texts two go to their place in the
    order.  The others are known to be shared; they get places of their own, spread
    over the whole order, so that a frequent passage does not fill one range.
    """
    choose = _minimisers(window, suffix_words)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            words = split_words(piece.column("text"))
            hashes = word_hashes(words)
            at = choose(words, hashes)
            if not len(at):
                continue
            letters = (hashes >> np.uint64(60)).astype(np.uint8)
            pairs = letters[:-1] << 4 | letters[1:]
            beginnings = run_hashes(hashes, suffix_words)[at]
            order = np.argsort(beginnings, kind="stable")
            shared = np.empty(len(at), bool)
            shared[order] = rank_in_groups(beginnings[order]) >= 2
            keys = piece.column("row_key").to_numpy()[words.text_of_word()[at]]
            starts = words.position_in_text()[at].astype(np.int32)
            spread = run_hashes(np.column_stack([keys.view(np.uint64), starts.astype(np.uint64)]).ravel(), 2)[::2]
            for known, suffixes in ((False, np.lib.stride_tricks.sliding_window_view(pairs, suffix_words - 1)[at[~shared], ::2]),
                                    (True, spread[shared].view(np.uint8).reshape(-1, 8))):
                chosen = shared == known
                if chosen.any():
                    yield pa.RecordBatch.from_arrays(
                        [_byte_strings(suffixes), pa.array(shared[chosen]), pa.array(keys[chosen]), pa.array(starts[chosen])],
                        ["suffix", "shared", "row_key", "start"])
    return rows


def _like_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes those that begin like the one before or after them."""
    last = None  # whether the last suffix of a batch is shared shows in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is not None:
            batch = pa.concat_batches([last, batch])
        suffixes = batch.column("suffix")
        equal = pc.equal(suffixes[1:], suffixes[:-1]).to_numpy(zero_copy_only=False)
        shared = batch.column("shared").to_numpy(zero_copy_only=False).copy()
        shared[1:] |= equal
        shared[:-1] |= equal
        batch = batch.set_column(1, "shared", pa.array(shared))
        last = batch.slice(batch.num_rows - 1)
        found = batch.slice(0, batch.num_rows - 1)
        yield found.filter(found.column("shared")).select(["row_key", "start"])
    if last is not None:
        yield last.filter(last.column("shared")).select(["row_key", "start"])


def _spans(width: int):
    """Join neighbouring runs with the same alignment to one maximal span."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), np.diff(list_bounds(batch.column("starts"))))
            starts, first_ids, first_starts = (flat_lists(batch.column(x)) for x in ("starts", "first_ids", "first_starts"))
            shift = first_starts.astype(np.int64) - starts
            order = np.lexsort((starts, shift, first_ids, row))
            row, starts, first_ids, shift = row[order], starts[order], first_ids[order], shift[order]
            if not len(row):
                continue
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (first_ids[1:] != first_ids[:-1]) | (shift[1:] != shift[:-1]) | (starts[1:] > starts[:-1] + width)
            low = np.flatnonzero(new)
            high = np.append(low[1:], len(row)) - 1
            last = np.iinfo(np.int64).max
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row[low])), pa.array(starts[low]),
                 pa.array((starts[high] + width - starts[low]).astype(np.int32)),
                 pa.array(first_ids[low], mask=first_ids[low] == last), pa.array((starts[low] + shift[low]).astype(np.int32))],
                ["id", "start", "n_words", "first_id", "first_start"])
    return rows


def repeated_passages(documents: DataFrame, width: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every passage of at least ``width`` words that also occurs earlier in the corpus.

    Returns one row per maximal passage: ``id, start, n_words`` (where the later copy
    lies, in words) and ``first_id, first_start`` (an earlier occurrence: a smaller
    id, or an earlier place in the same document).  Every copy but the first is
    reported, so links between documents are complete without listing all pairs.
    Null, empty and short texts have no passages; a null id counts as the largest.
    """
    seeds_in_window = (width - SEED_WORDS) * 9 // 20
    suffix_words = width - seeds_in_window + 1
    keyed = with_row_key(documents, id_column, text_column)
    parts = part_count(documents, text_column)
    shared = (
        keyed.select("row_key", "text")
        .mapInArrow(_suffix_rows(seeds_in_window, suffix_words), "suffix binary, shared boolean, row_key long, start int")
        .repartitionByRange(parts, "suffix").sortWithinPartitions("suffix")
        .mapInArrow(_like_neighbours, "row_key long, start int")
    )
    repeats = repeats_around(keyed, shared, width, width - suffix_words, parts)
    ids = keyed.select("row_key", "id").distinct()
    return ids.join(repeats, "row_key").drop("row_key").mapInArrow(_spans(width), SPAN_SCHEMA)


def passage_report(documents: DataFrame) -> DataFrame:
    """``doc_id, start_word, n_words, first_doc_id, first_start_word`` of all repeated passages of 50 words or more."""
    return repeated_passages(documents).select(
        F.col("id").alias("doc_id"), F.col("start").alias("start_word"), "n_words",
        F.col("first_id").alias("first_doc_id"), F.col("first_start").alias("first_start_word"))
