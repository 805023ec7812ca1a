"""Toxicity scores from a weighted finite-state grammar over clauses.

Insult and threat words with their weights are learned from labelled documents.
In each clause small transducers run side by side - target, negation, reported
speech and threat - and their product decides how much a matched word counts: an
insult aimed at someone more, a negated or quoted one less, a threat only with a
target.  A document's clause scores are turned into a probability by a logistic
model fitted on the same labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from codeweave.plans.stage import materialize

# Labelled documents used for fitting, at most about so many; they are spread over all labels by hash.
TRAINING_DOCUMENTS = 8_000
LEXICON_TERMS = 5_000
PREFIXES = (4, 5, 6, 7)
_CACHED_WORDS = 400_000

_TOKEN = re.compile(r"\w+|[.!?;:\n\"“”«»]")
_CLAUSE_END = frozenset(".!?;:\n")
# Function words of English, German, French and Spanish by their role in a clause.
ROLES = {
    "target": "you your yourself he she him her they them du dich dir ihr euch sie er tu toi te vous ils elle tú usted ustedes ellos ella",
    "negation": "not no never nobody isn aren wasn don doesn nicht kein keine nie pas jamais aucun nunca jamás ningún",
    "report": "said says say told tells called calls wrote quoted claims sagte sagt schrieb dit disait écrit dijo dice escribió \" “ ” « »",
    "threat": "kill hurt destroy burn shoot stab beat hang töten umbringen tuer frapper matar golpear",
}
_ROLE_OF = {word: role for role, words in ROLES.items() for word in words.split()}

# Each transducer: {(state, symbol): (next state, weight factor of the symbol)}; missing pairs keep the state at factor 1.
TARGETING = {("free", "target"): ("aimed", 1.0), ("aimed", "insult"): ("aimed", 1.5)}
NEGATING = {
    ("free", "negation"): ("near", 1.0), ("near", "negation"): ("near", 1.0),
    ("near", "other"): ("far", 1.0), ("far", "other"): ("free", 1.0),
    ("near", "insult"): ("free", 0.3), ("far", "insult"): ("free", 0.3),
    ("near", "threat"): ("free", 0.0), ("far", "threat"): ("free", 0.0),
}
REPORTING = {("free", "report"): ("quoted", 1.0), ("quoted", "insult"): ("quoted", 0.5), ("quoted", "threatened"): ("quoted", 0.5)}
THREATENING = {("free", "threat"): ("threat", 1.0), ("threat", "target"): ("free", 1.0)}
_GRAMMAR = (TARGETING, NEGATING, REPORTING, THREATENING)
_THREAT_WEIGHT = 2.0


def clause_score(symbols: list[tuple[str, float]]) -> float:
    """Weight of one clause, given its words' roles and weights, on the product of the transducers."""
    states = ("free",) * len(_GRAMMAR)
    total = 0.0
    for symbol, weight in symbols:
        carried_out = symbol == "target" and states[-1] == "threat"
        steps = [machine.get((state, symbol), (state, 1.0)) for machine, state in zip(_GRAMMAR, states)]
        states = tuple(step[0] for step in steps)
        if symbol == "insult":
            total += weight * float(np.prod([step[1] for step in steps]))
        elif carried_out:
            total += _THREAT_WEIGHT * REPORTING.get((states[2], "threatened"), ("", 1.0))[1]
    return total


class Model(NamedTuple):
    """Learned words (``word`` or ``prefix*``) with weights, and the logistic model over clause scores."""

    lexicon: dict[str, float]
    coefficients: tuple[float, ...]


class _Weights(dict):
    """Weight of each word seen: that of its best lexicon entry, or a negative mark for words with a role."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        found = max((self.lexicon.get(term, 0.0) for term in _terms(word)), default=0.0)
        if len(self) >= _CACHED_WORDS:
            self.clear()
        weight = self[word] = found or (-1.0 if _ROLE_OF.get(word) == "threat" else 0.0)
        return weight


def _terms(word: str) -> list[str]:
    return [word, *(word[:size] + "*" for size in PREFIXES if len(word) >= size)]


def clause_features(text: str | None, weights: dict[str, float]) -> tuple[float, float, float]:
    """Sum and largest of a text's clause scores (as logarithms), and whether any clause matched."""
    tokens = _TOKEN.findall(text.lower()) if text else []
    values = list(map(weights.__getitem__, tokens))
    if not any(values):
        return 0.0, 0.0, 0.0
    scores, clause, matched = [], [], False
    for token, value in zip([*tokens, "."], [*values, 0.0]):
        if token in _CLAUSE_END:
            if matched:
                scores.append(clause_score(clause))
            clause, matched = [], False
        else:
            clause.append(("insult", value) if value > 0 else (_ROLE_OF.get(token, "other"), 0.0))
            matched |= value != 0
    total = sum(scores)
    return float(np.log1p(total)), float(np.log1p(max(scores, default=0.0))), float(total > 0)


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each term the number of toxic and of clean documents that hold it, per batch."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(re.findall(r"\w+", text.lower())) if text else ()
            counts[toxic].update({term for word in words for term in _terms(word)})
        clean, toxic = counts
        terms = list(clean.keys() | toxic.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([held[term] for term in terms], pa.int64()) for held in (toxic, clean))],
            ["term", "toxic", "clean"])


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Ridge-regularised logistic regression by Newton's method; the last coefficient is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([0.1] * features.shape[1] + [1e-6])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(beta.tolist())


def _most_specific(found: dict[str, tuple[float, int]]) -> dict[str, float]:
    """Leave out a prefix if a longer entry holds nearly all of its toxic documents."""
    general = {
        shorter for term, (_, documents) in found.items() for shorter in _terms(term.rstrip("*"))[1:]
        if shorter != term and shorter in found and documents >= 0.95 * found[shorter][1]
    }
    return {term: weight for term, (weight, _) in found.items() if term not in general}


def train(
    documents: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS, max_terms: int = LEXICON_TERMS
) -> Model:
    """Learn the lexicon and the logistic model from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored).  About
    ``max_documents`` of them, chosen by a hash of the id, are used; equal texts count
    once, as toxic if any of them is.  The lexicon holds the ``max_terms`` terms that most
    toxic documents hold, of those that mark them.  Without labels of both kinds the model finds nothing toxic.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["doc_id"])
    # The chosen labels are few by construction, so documents need no shuffle.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sample = materialize(texts, "toxicity-training").groupBy("text").agg(F.max("toxic").alias("toxic"))
    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Model({}, (0.0, 0.0, 0.0, -5.0))
    # Log-odds less two standard errors, so that words seen in few documents need clearer evidence.
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    ratio = F.log(toxic / totals[1]) - F.log(clean / totals[0]) - 2 * F.sqrt(1 / toxic + 1 / clean)
    terms = (
        sample.mapInArrow(_term_counts, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= max(3, round(0.01 * totals[1])))
        .select("term", ratio.alias("weight"), "toxic").where("weight >= 1.5")
        .orderBy(F.desc("toxic"), "term").limit(max_terms)
    )
    lexicon = _most_specific({row["term"]: (row["weight"], row["toxic"]) for row in terms.collect()})

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(lexicon)
        for batch in batches:
            found = [clause_features(text.as_py(), weights) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.float64()) for x in zip(*found)), batch.column("toxic")], ["a", "b", "c", "toxic"])

    rows = np.array(sample.mapInArrow(features, "a double, b double, c double, toxic int").collect(), float)
    return Model(lexicon, _fit_logistic(rows[:, :3], rows[:, 3]))


def score(documents: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """All columns of ``documents`` as the struct ``document``, with ``score``, the probability of being toxic.

    Null and empty texts get the model's base score.
    """
    *slopes, intercept = model.coefficients

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(model.lexicon)
        for batch in batches:
            texts = batch.column("document").field(text_column)
            found = np.array([clause_features(text.as_py(), weights) for text in texts]).reshape(-1, 3)
            chance = 1 / (1 + np.exp(-np.clip(found @ slopes + intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(chance)], ["document", "score"])

    nested = documents.select(F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document"))
    return nested.mapInArrow(rows, StructType([nested.schema["document"], StructField("score", DoubleType())]))


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: CRC-32 of its id as text is divisible by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def score_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; labels of held-out documents are not used."""
    model = train(documents, labels.where(~is_held_out()))
    return score(documents.select("doc_id", "text"), model).select(
        F.col("document.doc_id").alias("doc_id"), is_held_out("document.doc_id").alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns unchanged."""
    return score(documents, train(documents, labels)).where(F.col("score") < threshold).select("document.*")
