"""Words of many texts at once, as numpy arrays over an Arrow text column.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Words, word hashes and hashes of consecutive words are computed for all texts of
a batch together, so tasks stay vectorised whatever the texts' lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
_PADDING = 8
_LONG_WORD = 256

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII letters in lower case, ASCII punctuation as white space, everything else unchanged.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 0x20
_FOLDED[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 0x20
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_MULTIPLIER_A = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER_B = np.uint64(0xC2B2AE3D27D4EB4F)


class Words(NamedTuple):
    """``bounds[i]:bounds[i + 1]`` are the words of text ``i``; starts and ends are byte offsets in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def position_in_text(self) -> np.ndarray:
        return np.arange(len(self.starts)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold about ``limit`` bytes (a longer text is a slice of its own)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)


def split_words(texts: pa.Array, fold: bool = False) -> Words:
    """Words of every text of an Arrow string column; null texts have none.

    With ``fold``, ASCII case and punctuation make no difference.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + _PADDING, np.uint8)
    if size:
        data[:size] = np.frombuffer(data_buffer, np.uint8)[offsets[0]: offsets[-1]]
    if fold:
        data[:size] = _FOLDED[data[:size]]
    offsets = offsets - offsets[0]
    inside = ~_IS_SPACE[data[:size]]
    first, last = np.ones(size, bool), np.ones(size, bool)
    first[1:] = ~inside[:-1]
    last[:-1] = ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    first[edges] = True
    last[edges - 1] = True
    starts = np.flatnonzero(inside & first)
    return Words(data, starts, np.flatnonzero(inside & last) + 1, np.searchsorted(starts, offsets))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER_A
    return values ^ (values >> np.uint64(29))


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    eight_bytes_at = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
    sizes = words.ends - words.starts
    hashes = _mix(sizes.astype(np.uint64) + np.uint64(seed * 0x10001 + 1))
    todo = np.flatnonzero(sizes <= _LONG_WORD)
    done = 0
    while len(todo):
        left = sizes[todo] - done
        lane = eight_bytes_at[words.starts[todo] + done] & _LOW_BYTES[np.minimum(left, 8)]
        hashes[todo] = _mix((hashes[todo] ^ lane) * _MULTIPLIER_B)
        todo, done = todo[left > 8], done + 8
    for i in np.flatnonzero(sizes > _LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(words.data[words.starts[i]: words.ends[i]].tobytes(), seed)
    return hashes


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mix(left * _MULTIPLIER_B + right)


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Element ``i`` hashes the ``width`` consecutive words that start at word ``i``."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    block, size = hashes, 1
    result, covered = None, 0
    while size <= width:
        if width & size:
            piece = block[covered: covered + count]
            result = piece if result is None else _join(result[:count], piece)
            covered += size
        block, size = _join(block[:-size], block[size:]) if len(block) > size else block[:0], size * 2
    return result


def whole_runs(words: Words, width: int) -> np.ndarray:
    """Whether the ``width`` words from each run start lie in one text."""
    count = max(0, len(words.starts) - width + 1)
    last_start = np.repeat(words.bounds[1:], np.diff(words.bounds))[:count] - width
    return np.arange(count) <= last_start


def group_lists(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The distinct keys, and for each column one list per key in the rows' order."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    offsets = pa.array(np.append(cuts, len(keys)), pa.int32())
    return keys[cuts], [pa.ListArray.from_arrays(offsets, pa.array(column[order])) for column in columns]


def flat_lists(column: pa.Array) -> np.ndarray:
    """All values of a list column, one after another."""
    return column.flatten().to_numpy(zero_copy_only=False)
