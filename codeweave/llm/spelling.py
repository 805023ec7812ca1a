"""Spelling variants: words one edit apart, and the common word that each rare one stands for.

A trie holds words by how often letters of successive groups occur in them.  One
edit adds a letter to one group (a surplus), takes one from a group (a deficit) or
does both, so a depth-first search that may spend one of each reaches every word one
edit away; the words at its leaves are compared letter by letter.

The trie is cut into shards by three letters at one end of the word and by its first
two levels.  An edit leaves the first or the last three letters of a word alone, so
every pair of near words meets in a shard.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeweave.plans.stage import materialize

LETTERS = "a-zA-ZÀ-ÿ"
SHORTEST = 7
END = 3
GROUPS = 10
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 10
WORDS_PER_TASK = 50_000
_ROWS_AT_ONCE = 200_000
_SEARCH_AT_ONCE = 400_000
_WORDS_HELD = 500_000
_SPAN = 1 << 19  # more than any count of letters that a key can tell apart
_WIDTH = 32  # longer words are compared one by one
# Shards that a word looks into, as changes of its first two counts; the last two spend the surplus, the deficit or both.
_MOVES = np.array([(0, 0), (1, 0), (0, 1), (1, -1)])
_ROWS = "key long, move byte, word string, n long"


def count_words(documents: DataFrame, damage: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``word, n``: runs of letters of at least ``SHORTEST`` letters, A-Z in lower case, and how often they occur.

    ``damage`` > 0 makes up misspellings for trials: where it divides the CRC-32 of
    ``<id>:<word>``, that document's word loses the letter at the CRC's remainder by
    its length.  A null text has no words; a null id reads as empty.
    """
    pattern = re.compile(f"[{LETTERS}]{{{SHORTEST},}}")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                # bytes.lower() changes A-Z only
                words = Counter(pattern.findall((text.as_py() or "").encode().lower().decode()))
                start = zlib.crc32(f"{doc_id or ''}:".encode())
                for word, n in words.items():
                    if damage:
                        check = zlib.crc32(word.encode(), start)
                        if check % damage == 0:
                            at = check % len(word)
                            word = word[:at] + word[at + 1:]
                    total[word] += n
            if len(total) > _WORDS_HELD:
                yield _counted(total)
                total = Counter()
        yield _counted(total)

    chosen = documents.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    counted = chosen.mapInArrow(rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.length("word") >= SHORTEST)


def _counted(total: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])


class _Letters:
    """The letters of many words: one byte each, with the words' lengths and letter-group counts."""

    def __init__(self, words: list[str]):
        self.words = words
        self.codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        owner = np.repeat(np.arange(len(words)), self.sizes)
        self.counts = np.bincount(owner * GROUPS + self.codes % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)

    def end(self, last: bool) -> np.ndarray:
        """The first or last three letters as one number."""
        first = self.starts + (self.sizes - END if last else 0)
        return sum(self.codes[first + i].astype(np.int64) << (8 * i) for i in range(END))

    def aligned(self, right: bool) -> np.ndarray:
        """Words of up to ``_WIDTH`` letters as rows of a matrix, filled up with zeros on one side."""
        short = np.minimum(self.sizes, _WIDTH)
        rows = np.repeat(np.arange(len(short)), short)
        column = np.arange(len(rows)) - np.repeat(np.cumsum(short) - short, short)
        matrix = np.zeros((len(short), _WIDTH), np.uint8)
        matrix[rows, column + (_WIDTH - short)[rows] if right else column] = self.codes[self.starts[rows] + column]
        return matrix


def _to_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per word and shard in which it is stored or looked up."""
    for batch in batches:
        if not batch.num_rows:
            continue
        letters = _Letters(batch.column("word").to_pylist())
        for last in (False, True):
            corner = letters.end(last) * 2 + last
            for move, change in enumerate(_MOVES):
                first, second = (letters.counts[:, :2] + change).T % _SPAN
                key = (corner * _SPAN + first) * _SPAN + second
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(np.full(len(key), move, np.int8)), batch.column("word"), batch.column("n")],
                    ["key", "move", "word", "n"])


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    shorter = min(len(a), len(b))
    same = next((i for i in range(shorter) if a[i] != b[i]), shorter)
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _near(letters: _Letters, left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs ``a[i], b[i]`` are one edit apart."""
    gap = letters.sizes[a] - letters.sizes[b]
    differ = left[a] != left[b]
    shorter = np.minimum(letters.sizes[a], letters.sizes[b])
    common = differ.argmax(axis=1) + (right[a] != right[b])[:, ::-1].argmax(axis=1)
    near = np.where(gap == 0, differ.sum(axis=1) == 1, (np.abs(gap) == 1) & (common >= shorter))
    for i in np.flatnonzero(shorter >= _WIDTH):
        near[i] = one_edit_apart(letters.words[a[i]], letters.words[b[i]])
    return near


def _search(keys: np.ndarray, moves: np.ndarray, letters: _Letters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of near words among whole shards (rows as made by ``_to_shards``), each pair once."""
    stored = np.flatnonzero(moves == 0)
    levels = letters.counts[:, 2:]
    stored = stored[np.lexsort((*levels[stored].T[::-1], keys[stored]))]
    roots, node = np.unique(keys[stored], return_inverse=True)
    children = []  # per level, parent * _SPAN + count of every node, in order
    for level in range(levels.shape[1]):
        nodes, node = np.unique(node * _SPAN + levels[stored, level], return_inverse=True)
        children.append(nodes)
    leaf_starts = np.searchsorted(node, np.arange(len(children[-1]) + 1))
    first = letters.end(False)
    left, right = letters.aligned(False), letters.aligned(True)

    root = np.searchsorted(roots, keys)
    known = np.flatnonzero(roots[np.minimum(root, len(roots) - 1)] == keys) if len(roots) else np.zeros(0, np.int64)
    surplus, deficit = (_MOVES[moves] <= 0).all(axis=1), (_MOVES[moves] >= 0).all(axis=1)
    todo = [(0, part, root[part], surplus[part], deficit[part]) for part in np.array_split(known, len(known) // _SEARCH_AT_ONCE + 1)]
    while todo:
        level, word, node, more, less = todo.pop()
        if len(word) > _SEARCH_AT_ONCE:
            half = len(word) // 2
            todo += [(level, *(x[part] for x in (word, node, more, less))) for part in (slice(half), slice(half, None))]
        elif level < len(children):
            found = []
            for step, allowed in ((0, None), (1, more), (-1, less)):
                on = slice(None) if allowed is None else allowed
                want = node[on] * _SPAN + levels[word[on], level] + step
                at = np.searchsorted(children[level], want)
                hit = children[level][np.minimum(at, len(children[level]) - 1)] == want
                found.append((word[on][hit], at[hit], more[on][hit] & (step != 1), less[on][hit] & (step != -1)))
            todo.append((level + 1, *(np.concatenate(x) for x in zip(*found))))
        elif len(word):
            sizes = leaf_starts[node + 1] - leaf_starts[node]
            ends = np.cumsum(sizes)
            for low in range(0, int(ends[-1]), _SEARCH_AT_ONCE):
                at = np.arange(low, min(low + _SEARCH_AT_ONCE, int(ends[-1])))
                owner = np.searchsorted(ends, at, side="right")
                a, b = word[owner], stored[leaf_starts[node[owner]] + at - (ends - sizes)[owner]]
                # Words of one shard find each other twice, and words alike at both ends meet in two shards.
                once = ((moves[a] > 0) | (a < b)) & ((keys[a] // _SPAN // _SPAN % 2 == 0) | (first[a] != first[b]))
                a, b = a[once], b[once]
                near = _near(letters, left, right, a, b)
                yield a[near], b[near]


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search sorted shards, as many whole ones at a time as fit."""
    held, rows = [], 0

    def search(table: pa.Table) -> Iterator[pa.RecordBatch]:
        counts = table.column("n").to_numpy()
        words = table.column("word").combine_chunks()
        for a, b in _search(table.column("key").to_numpy(), table.column("move").to_numpy(), _Letters(words.to_pylist())):
            both, other = np.concatenate([a, b]), np.concatenate([b, a])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.take(pa.array(both))), pa.array(words.take(pa.array(other))), pa.array(counts[other])],
                ["word", "near", "near_n"])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows >= _ROWS_AT_ONCE:
            table = pa.Table.from_batches(held)
            cut = int(np.searchsorted(table.column("key").to_numpy(), batch.column("key")[-1].as_py()))
            if cut:
                yield from search(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                rows = table.num_rows - cut
    if held:
        yield from search(pa.Table.from_batches(held))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all words of ``vocabulary`` (``word, n``) that are one edit apart, both ways round.

    Words must be distinct and have at least ``SHORTEST`` letters.
    """
    tasks = vocabulary.count() // WORDS_PER_TASK + 1
    shards = vocabulary.select("word", "n").mapInArrow(_to_shards, _ROWS)
    placed = shards.repartition(tasks, "key").sortWithinPartitions("key")
    return placed.mapInArrow(_pairs, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms`` (``word, form``): the last word that following forms leads to.

    Every round doubles the steps taken.  Each step multiplies the frequency by
    ``FORM_RATIO``, so there are few.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def variant_report(documents: DataFrame, damage: int = 0, least: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word that occurs at least ``least`` times.

    ``form`` is the most frequent word one edit away (of equals the first by code
    points) if it is ``FORM_RATIO`` times as frequent, else null; ``root`` is where
    following forms ends.
    """
    vocabulary = materialize(count_words(documents, damage).where(F.col("n") >= least), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    form_n = -F.col("best.rank")
    known = form_n >= FORM_RATIO * F.col("n")
    judged = materialize(vocabulary.join(best, "word", "left").select(
        "word", F.when(known, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, form_n).alias("form_n")), "word-variants")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
