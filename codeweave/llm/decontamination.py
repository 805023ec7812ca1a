"""Benchmark items inside documents, by runs of words that the edits must leave intact.

An item with at most ``k`` edited words is cut into ``k + 1`` runs of two to five
words.  Each edit touches one run at most, so one run stays as it is, wherever the
edits lie.  All runs of all items are looked up in every text; each hit tells where
the item would start.  Places that hold too few of the item's words are dropped,
the others are checked by their exact edit distance in words.  No item is missed.
Items of fewer than five words allow no edit and are looked up as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from codeweave.llm.words import Words, run_hashes, split_words, text_slices, whole_runs, word_hashes

# Share of an item's words that may be edited.
MAX_EDITS = 0.2
# Shorter items are reported too, but a document is not dropped for holding one.
LEAST_WORDS = 5
ITEMS_PER_PASS = 20_000
# Hits that are checked together; it bounds memory where many items share a run that a text repeats.
HITS_PER_CHECK = 1 << 18
_KEY = np.uint64(0xD6E8FEB86659FD93)


def _slots(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return ((keys * _KEY) >> np.uint64(65 - len(table).bit_length())).astype(np.int64)


def _bit_table(keys: np.ndarray) -> np.ndarray:
    """Marks for quick lookups; a key without a mark is surely not among ``keys``."""
    table = np.zeros(1 << max(16, (16 * len(keys)).bit_length()), bool)
    table[_slots(keys, table)] = True
    return table


def _word_of_item(symbols: np.ndarray, owners: np.ndarray) -> np.ndarray:
    return symbols ^ ((owners.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


class Lookup(NamedTuple):
    """All runs of ``width`` words that items are cut into: sorted hashes, their items and places, and a bit table."""

    width: int
    keys: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    table: np.ndarray


class Items(NamedTuple):
    """Benchmark items ready for lookup; ``held`` marks the words of each item."""

    ids: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray
    held: np.ndarray
    lookups: list[Lookup]


def _most_edits(sizes: np.ndarray) -> np.ndarray:
    return (sizes * MAX_EDITS).astype(np.int64)


def index_items(ids: list[int | None], texts: list[str], least_words: int = 1) -> Items:
    words = split_words(pa.array(texts, pa.string()), fold=True)
    symbols, sizes = word_hashes(words), np.diff(words.bounds)
    usable = np.flatnonzero(sizes >= max(1, least_words))
    runs = _most_edits(sizes[usable]) + 1
    owners = np.repeat(usable, runs)
    number = np.arange(len(owners)) - np.repeat(np.cumsum(runs) - runs, runs)
    offsets = sizes[owners] * number // np.repeat(runs, runs)
    widths = sizes[owners] * (number + 1) // np.repeat(runs, runs) - offsets
    lookups = []
    for width in np.unique(widths).tolist():
        chosen = widths == width
        keys = run_hashes(symbols, width)[words.bounds[owners[chosen]] + offsets[chosen]]
        order = np.argsort(keys)
        lookups.append(Lookup(width, keys[order], owners[chosen][order], offsets[chosen][order], _bit_table(keys)))
    return Items(pa.array(ids, pa.int64()), symbols, words.bounds, _bit_table(_word_of_item(symbols, words.text_of_word())), lookups)


def _candidates(words: Words, symbols: np.ndarray, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``text, item, first word`` (the word where the item would start) of every run found, in blocks."""
    text_of_word = words.text_of_word()
    for width, keys, owners, offsets, table in items.lookups:
        runs = run_hashes(symbols, width)
        at = np.flatnonzero(table[_slots(runs, table)] & whole_runs(words, width))
        low = np.searchsorted(keys, runs[at], "left")
        counts = np.searchsorted(keys, runs[at], "right") - low
        ends = np.cumsum(counts)
        for first in range(0, int(ends[-1]) if len(ends) else 0, HITS_PER_CHECK):
            hit = np.arange(first, min(first + HITS_PER_CHECK, int(ends[-1])))
            place = np.searchsorted(ends, hit, "right")
            found = low[place] + hit - (ends - counts)[place]
            yield text_of_word[at[place]], owners[found], at[place] - offsets[found]


def _enough_words(symbols: np.ndarray, low: np.ndarray, high: np.ndarray, items: Items, owners: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Whether ``symbols[low:high]`` has at least ``least`` words that the item has too."""
    enough = np.empty(len(owners), bool)
    for first in range(0, len(owners), 1 << 14):
        part = slice(first, first + (1 << 14))
        sizes = high[part] - low[part]
        starts = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) + np.repeat(low[part] - starts, sizes)
        held = items.held[_slots(_word_of_item(symbols[place], np.repeat(owners[part], sizes)), items.held)]
        enough[part] = np.add.reduceat(held, starts, dtype=np.int64) >= least[part]
    return enough


def _edits(symbols: np.ndarray, low: np.ndarray, high: np.ndarray, items: Items, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edit distance of each item to any part of ``symbols[low:high]``, and where that part ends."""
    sizes = items.bounds[owners + 1] - items.bounds[owners]
    columns = np.arange(int((high - low).max()))
    place = low[:, None] + columns
    region = np.where(place < high[:, None], symbols[np.minimum(place, len(symbols) - 1)], np.uint64(0))
    row = np.zeros((len(owners), len(columns) + 1), np.int32)
    best, ends = np.zeros(len(owners), np.int32), np.zeros(len(owners), np.int64)
    ramp = np.arange(len(columns) + 1, dtype=np.int32)
    for i in range(int(sizes.max())):
        symbol = items.symbols[np.minimum(items.bounds[owners] + i, len(items.symbols) - 1)]
        new = row + 1
        np.minimum(new[:, 1:], row[:, :-1] + (region != symbol[:, None]), out=new[:, 1:])
        row = np.minimum.accumulate(new - ramp, axis=1) + ramp
        done = sizes == i + 1
        ends[done] = row[done].argmin(axis=1)
        best[done] = row[done].min(axis=1)
    return best, low + ends


def _matches(words: Words, symbols: np.ndarray, items: Items, text: np.ndarray, owner: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``text, item, edits, end`` of the places that hold their item, one row each."""
    sizes = items.bounds[owner + 1] - items.bounds[owner]
    slack = _most_edits(sizes)
    low = np.maximum(first - slack, words.bounds[text])
    high = np.minimum(first + sizes + slack, words.bounds[text + 1])
    kept = np.flatnonzero(_enough_words(symbols, low, high, items, owner, sizes - slack))
    kept = kept[np.argsort(sizes[kept], kind="stable")]
    found = [np.zeros((0, 4), np.int64)]
    at = 0
    while at < len(kept):
        step = max(1, 400_000 // int(2 * sizes[kept[min(at + 4096, len(kept)) - 1]]))
        block = kept[at: at + min(step, 4096)]
        edits, ends = _edits(symbols, low[block], high[block], items, owner[block])
        held = edits <= slack[block]
        found.append(np.column_stack([text[block], owner[block], edits, ends])[held])
        at += len(block)
    return np.concatenate(found)


def _leaks(texts: pa.Array, items: Items) -> tuple[np.ndarray, ...]:
    """``text, item, start, words, edits`` of the best match of every item found in each text."""
    words = split_words(texts, fold=True)
    symbols = word_hashes(words)
    found = np.zeros((0, 4), np.int64)
    for candidates in _candidates(words, symbols, items):
        text, owner, first = np.unique(np.column_stack(candidates), axis=0).T
        found = np.concatenate([found, _matches(words, symbols, items, text, owner, first)])
        found = found[np.lexsort(found.T[::-1])]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        found = found[new]
    text, owner, edits, ends = found.T
    sizes = items.bounds[owner + 1] - items.bounds[owner]
    start = np.maximum(ends - sizes, words.bounds[text]) - words.bounds[text]
    return text, owner, start, sizes, edits


def _item_passes(benchmark: DataFrame, least_words: int = 1) -> Iterator[Items]:
    """The items in blocks of bounded size, so that what is sent to the tasks is bounded as well."""
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").dropDuplicates().toLocalIterator()
    ids, texts = [], []
    for item_id, text in rows:
        ids.append(item_id)
        texts.append(text)
        if len(ids) == ITEMS_PER_PASS:
            yield index_items(ids, texts, least_words)
            ids, texts = [], []
    if ids:
        yield index_items(ids, texts, least_words)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start_word, n_words, edits`` for every document that holds a benchmark item.

    An item is held if some part of the text is at most a fifth of the item's words
    away in edit distance; case and ASCII punctuation make no difference.  So items of
    fewer than five words must occur unedited.  Null texts and items without words are
    ignored; an item without an id is reported with a null.
    """
    schema = "doc_id long, item_id long, start_word int, n_words int, edits int"

    def searched(items: Items):
        def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in text_slices(batches):
                text, owner, start, size, edits = _leaks(piece.column("text"), items)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array(text)), items.ids.take(pa.array(owner)),
                     *(pa.array(column.astype(np.int32)) for column in (start, size, edits))],
                    ["doc_id", "item_id", "start_word", "n_words", "edits"])
        return rows

    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = documents.sparkSession.createDataFrame([], schema)
    for items in _item_passes(benchmark):
        found = found.union(chosen.mapInArrow(searched(items), schema))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that hold no benchmark item of ``least_words`` words or more, with their columns unchanged."""
    def clean(items: Items):
        def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in text_slices(batches):
                kept = np.ones(piece.num_rows, bool)
                kept[_leaks(piece.column("text"), items)[0]] = False
                yield piece.filter(pa.array(kept)).select(["document"])
        return rows

    for items in _item_passes(benchmark, least_words):
        nested = documents.select("text", F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document"))
        documents = nested.mapInArrow(clean(items), StructType([nested.schema["document"]])).select("document.*")
    return documents
