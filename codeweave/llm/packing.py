"""Packing tokenised documents into sequences of bounded length.

Hierarchical residual packing: every task packs its pieces best-fit, largest
first, and settles the sequences that are full enough.  What is left - the
roomiest sequences of each task, a bounded number - is merged in groups of tasks
and packed again, each open sequence now being one item, until one group is left.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweave.plans.stage import materialize

SEQUENCE_TOKENS = 2048
END_OF_TEXT = b"\0\0\0\0"
PIECES_PER_TASK = 50_000
TASKS_PER_MERGE = 16
# Open sequences that a task hands on.  After best-fit at most one sequence is under
# half full, so only few others can still take something in.
OPEN_PER_TASK = 256
_MEMBER = "struct<doc_id:bigint,piece:int,start:bigint,length:int,ids_crc32:bigint>"
_CACHED_WORDS = 600_000
# str.split() also splits at these four, to which the tokenizer gives ids.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(rf"[\S{_SEPARATORS}]+")


def split_text(text: str) -> list[str]:
    """The text's words, parted by what the tokenizer takes for white space."""
    return _WORD.findall(text) if any(map(text.__contains__, _SEPARATORS)) else text.split()


class WordTokens(dict):
    """Token ids (little-endian bytes) of white-space separated words.

    The tokenizer never joins text across white space, so a text's ids are its words'
    ids one after another; only new words are encoded.  A word's closing full stops
    and commas are tokens of their own after a letter or digit, and ASCII case is
    folded by the tokenizer, so such variants share one encoding.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.stems: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,")
        if len(stem) == len(word) or not stem[-1:].isalnum():
            ids = self._stem(word)
        else:
            ids = self._stem(stem) + self._stem(word[len(stem):])
        if len(word) < 64:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _stem(self, stem: str) -> bytes:
        stem = stem.lower() if stem.isascii() and "<|" not in stem else stem
        ids = self.stems.get(stem)
        if ids is None:
            ids = np.array(self.tokenizer.encode(stem, add_special_tokens=False).ids, "<u4").tobytes()
            if len(stem) < 64:
                if len(self.stems) >= _CACHED_WORDS:
                    self.stems.clear()
                self.stems[stem] = ids
        return ids


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    """The words encoded so far, kept while a Python worker runs one task after another."""
    return WordTokens(path)


def token_pieces(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's token ids and a closing id 0, cut into pieces only where longer than a sequence.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, with ``with_ids``, the ``ids``
    themselves.  A null text counts as empty.  ``tokenizer`` is the path of a tokenizer
    file that every executor can read.
    """
    size = SEQUENCE_TOKENS * 4

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                found = []
                for doc_id, text in zip(part.column("id").to_pylist(), part.column("text")):
                    data = b"".join(map(tokens.__getitem__, split_text(text.as_py() or ""))) + END_OF_TEXT
                    for piece, start in enumerate(range(0, len(data), size)):
                        ids = data[start: start + size]
                        found.append((doc_id, piece, start // 4, len(ids) // 4, zlib.crc32(ids), ids))
                columns = list(zip(*found))
                arrays = [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()))]
                if with_ids:
                    arrays.append(pa.array([np.frombuffer(ids, "<i4") for ids in columns[5]], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(arrays)])
    chosen = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(rows, "doc_id long, piece int, start long, length int, ids_crc32 long" + ", ids array<int>" * with_ids)


def best_fit(sizes: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin that still has room."""
    bins_with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    chosen = np.empty(len(sizes), np.int64)
    count = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            found = bins_with_room[room].pop()
            if not bins_with_room[room]:
                rooms ^= 1 << room
        else:
            room, found, count = capacity, count, count + 1
        chosen[item] = found
        left = room - size
        if left:
            if not bins_with_room[left]:
                rooms |= 1 << left
            bins_with_room[left].append(found)
    return chosen


def _pack_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack one task's items (``fill, members``) and mark the sequences that stay open."""
    filled = [batch for batch in batches if batch.num_rows]
    if not filled:
        return
    table = pa.Table.from_batches(filled)
    fills = table.column("fill").to_numpy()
    bins = best_fit(fills)
    order = np.argsort(bins, kind="stable")
    members = table.column("members").combine_chunks().take(pa.array(order))
    if isinstance(members, pa.ChunkedArray):
        members = members.combine_chunks()
    total = np.bincount(bins, weights=fills).astype(np.int32)
    counts = np.bincount(bins, weights=pc.list_value_length(table.column("members")).to_numpy()).astype(np.int64)
    packed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), members.flatten())
    open_bins = np.zeros(len(total), bool)
    open_bins[np.argsort(total, kind="stable")[:OPEN_PER_TASK]] = True
    open_bins &= total < SEQUENCE_TOKENS
    yield pa.RecordBatch.from_arrays([pa.array(total), packed, pa.array(open_bins)], ["fill", "members", "open"])


def _place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("members")
        counts = pc.list_value_length(members).to_numpy()
        flat = members.flatten()
        columns = {name: flat.field(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
        lengths = columns["length"].to_numpy()
        before = np.cumsum(lengths) - lengths
        first = np.cumsum(counts) - counts
        offsets = before - np.repeat(before[first], counts) if len(lengths) else before
        sequence = np.repeat(batch.column("sequence_id").to_numpy(), counts)
        yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(sequence), pa.array(offsets.astype(np.int64))], [*columns, "sequence_id", "offset"])


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """Place pieces of at most ``SEQUENCE_TOKENS`` tokens into as few sequences as possible.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``; a sequence's
    pieces lie one after another from offset 0.
    """
    names = ("doc_id", "piece", "start", "length", "ids_crc32")
    items = materialize(pieces.select(F.col("length").alias("fill"), F.array(F.struct(*names)).alias("members")), "packing-pieces")
    tasks = items.count() // PIECES_PER_TASK + 1
    schema = f"fill int, members array<{_MEMBER}>, open boolean"
    settled = []
    while True:
        packed = materialize(items.repartition(tasks, F.col("members")[0]).mapInArrow(_pack_task, schema), "packing-round")
        if tasks == 1:
            settled.append(packed)
            break
        settled.append(packed.where("not open"))
        items = packed.where("open").select("fill", "members")
        tasks = -(-tasks // TASKS_PER_MERGE)
    sequences = settled[0]
    for more in settled[1:]:
        sequences = sequences.union(more)
    numbered = sequences.select("members", F.monotonically_increasing_id().alias("sequence_id"))
    return numbered.mapInArrow(_place, "doc_id long, piece int, start long, length int, ids_crc32 long, sequence_id long, offset long")


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack whole documents; ``tokenizer`` defaults to the word tokenizer in ``TOKENIZER_DIR``."""
    return pack_pieces(token_pieces(documents, tokenizer or _default_tokenizer())).withColumn("length", F.col("length").cast("long"))


def pack_token_ids(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """What ``pack_documents`` returns, with the ``ids`` of every piece: all that it takes to write the sequences."""
    pieces = token_pieces(documents, tokenizer or _default_tokenizer(), with_ids=True)
    pieces = materialize(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    # Packing moves the pieces' numbers and lengths only; ids may repeat, so rows stand in for them.
    placed = pack_pieces(pieces.withColumn("doc_id", F.col("row"))).select(F.col("doc_id").alias("row"), "sequence_id", "offset")
    return pieces.join(placed, "row").select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset", "ids")
