"""Removal of word sequences that the corpus holds earlier, by difference-cover anchors.

``DIFFERENCE_COVER`` is a set of residues modulo ``PERIOD`` such that every distance
between two positions is a difference of two of its members.  Two equal runs of
``width`` words at any two places therefore have, within their first ``PERIOD``
words, a common offset at which both positions are in the cover.  Hashing
``width - PERIOD + 1`` words at cover positions only (4 of 13) finds every match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from codeweave.llm.repeats import later_repeats, list_bounds, part_count, with_row_key
from codeweave.llm.words import Words, flat_lists, split_words, text_slices, whole_runs

PERIOD = 13
DIFFERENCE_COVER = (0, 1, 3, 9)


def _cover_positions(anchor_words: int):
    in_cover = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)

    def choose(words: Words, hashes: np.ndarray) -> np.ndarray:
        whole = whole_runs(words, anchor_words)
        return np.flatnonzero(whole & in_cover[words.position_in_text()[: len(whole)] % PERIOD])
    return choose


def _without_repeats(width: int):
    """Cut the covered words out of every text; untouched texts keep their white space."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            starts = piece.column("starts")
            texts, counts, removed, digests = [], [], [], []
            split = split_words(piece.column("text"))
            at = flat_lists(starts) + np.repeat(split.bounds[:-1], np.diff(list_bounds(starts)))
            edges = np.zeros(len(split.starts) + 1, np.int32)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + width, -1)
            kept = np.cumsum(edges[:-1]) == 0
            for text, low, high in zip(piece.column("text").to_pylist(), split.bounds, split.bounds[1:]):
                words = text.encode().split() if text else []
                cut = int(high - low - np.count_nonzero(kept[low:high]))
                if cut:
                    words = list(compress(words, kept[low:high]))
                joined = b" ".join(words)
                texts.append(joined.decode() if cut else text)
                counts.append(int(high - low))
                removed.append(cut)
                digests.append(hashlib.sha256(joined).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [piece.column("document"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                ["document", "text", "n_words", "n_removed", "kept_sha256"])
    return rows


def drop_repeated_runs(documents: DataFrame, width: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word covered by a run of ``width`` words that also starts earlier.

    Earlier means in a document with a smaller id, or earlier in the same document;
    runs are judged on the input, so the first occurrence always stays whole.

    Returns one row per input row: ``document`` (a struct of the row's other columns),
    ``text`` (the kept words joined by one space; unchanged if nothing was removed),
    ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words joined by one space).
    A null text has no words and stays null; a null id counts as the largest; rows
    with equal id and text get equal results and do not count as each other's repeats.
    """
    if width < PERIOD:
        raise ValueError(f"width must be at least {PERIOD}")
    anchor_words = width - PERIOD + 1
    keyed = with_row_key(documents, id_column, text_column)
    repeats = later_repeats(keyed, width, _cover_positions(anchor_words), anchor_words, part_count(documents, text_column))
    joined = keyed.repartition("row_key").join(repeats.select("row_key", "starts").hint("shuffle_hash"), "row_key", "left")
    schema = StructType([
        joined.schema["document"], StructField("text", StringType()), StructField("n_words", LongType()),
        StructField("n_removed", LongType()), StructField("kept_sha256", StringType())])
    return joined.mapInArrow(_without_repeats(width), schema)


def removal_report(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for every document."""
    return drop_repeated_runs(documents).select(F.col("document.doc_id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")
