"""Secrets in text: credentials by their form, and unknown ones by who holds them.

Passwords in assignments, access keys and long hexadecimal strings are found by
pattern.  Other random-looking strings are only candidates: a credential belongs to
one owner, while sample keys, checksums and identifiers of public things are copied
from place to place.  So every candidate's hash is counted over the whole corpus by
distinct repositories and owners, and only those that stay with one owner are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweave.plans.stage import materialize

# Kinds in the order in which spans with the same start are listed, each with its pattern, the group that is the
# secret and how long that group has to be.  Case is folded for ASCII letters only.
KINDS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
OWNED = "owned"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# A live credential is at home in so many owners' repositories at most; a copied example is in more.
MOST_OWNERS = 1
# Secrets that several owners hold are looked up in so many groups, as one of them can be in most documents.
SALTS = 32
_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("digest", pa.binary()), ("live", pa.bool_())])
_COUNTS = [f"n_{kind}" for kind in KINDS]


def looks_live(value: str) -> bool:
    """Whether a string mixes letters and digits with few repeats, unlike a word or a placeholder."""
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value)) and len(set(value)) >= 8


def _generated(value: str) -> bool:
    return looks_live(value) and any(map(str.isupper, value)) and any(map(str.islower, value))


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``start, kind, end, secret`` of all spans, in order; candidates that no known kind covers have the last kind."""
    found = []
    for kind, (pattern, group, shortest) in enumerate(KINDS.values()):
        for match in pattern.finditer(text):
            if len(match[group]) >= shortest:
                found.append((match.start(), kind, match.end(), match[group]))
    known = [(start, end) for start, _, end, _ in found]
    for match in CANDIDATE.finditer(text):
        if _generated(match[0]) and not any(start < match.end() and match.start() < end for start, end in known):
            found.append((match.start(), len(KINDS), match.end(), match[0]))
    return sorted(found)


def _listed(spans: list[tuple]) -> str:
    names = [*KINDS, OWNED]
    return ",".join(f"{names[kind]}:{start}:{end}" for start, kind, end, *_ in spans)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and spans of every text; of the secrets themselves only digests leave the task."""
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            spans = find_spans(text.as_py() or "")
            known = [span for span in spans if span[1] < len(KINDS)]
            counts = [sum(span[1] == kind for span in known) for kind in range(len(KINDS))]
            found = [(start, kind, end, sha256(secret.encode()).digest(), looks_live(secret)) for start, kind, end, secret in spans]
            rows.append((*counts, sha256(_listed(known).encode()).hexdigest(), [dict(zip(_SPAN.names, span)) for span in found]))
        types = [*[pa.int64()] * len(KINDS), pa.string(), pa.list_(_SPAN)]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(types), types)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("repository"), *columns], ["doc_id", "repository", *_COUNTS, "base_sha256", "found"])


def shared_secrets(secrets: DataFrame, most_owners: int = MOST_OWNERS) -> DataFrame:
    """``digest, owners, repositories`` of the secrets (``digest, repository``) that more than ``most_owners`` owners hold.

    The owner is the part of a repository's name before the first slash.
    """
    owner = F.substring_index("repository", "/", 1).alias("owner")
    held = secrets.select("digest", "repository", owner).distinct()
    by_owner = held.groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")).where(F.col("owners") > most_owners)


def secret_report(documents: DataFrame, repository: str = "source", most_owners: int = MOST_OWNERS) -> DataFrame:
    """One row per document with its secrets; positions are code points, ends exclusive.

    ``n_assign, n_access, n_hex`` count the spans of known kinds and ``base_sha256`` is a
    digest of their list.  ``spans`` lists all spans as ``kind:start:end``, with those that
    only their owners reveal as kind ``owned``; ``n_owned`` counts these.  ``n_live`` counts
    all spans whose secret looks generated and stays with ``most_owners`` owners, and
    ``n_copied`` those of known kinds that more owners hold.  A null text counts as empty, a
    null repository as one without a name.
    """
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    chosen = documents.select("doc_id", F.coalesce(repository, F.lit("")).alias("repository"), "text")
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    scanned = chosen.mapInArrow(_scan, f"doc_id {id_type}, repository string, {counts}, base_sha256 string, "
                                       "found array<struct<start:int,kind:int,end:int,digest:binary,live:boolean>>")
    rows = materialize(scanned.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    each = rows.where(F.size("found") > 0).select("row", "repository", F.inline("found"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    shared = shared_secrets(each, most_owners).select("digest", salts)
    copied = each.withColumn("salt", (F.col("row") % SALTS).cast("int")).join(shared, ["digest", "salt"], "left_semi")
    by_row = copied.groupBy("row").agg(F.collect_set("digest").alias("copied"))
    judged = rows.join(by_row, "row", "left").withColumn("copied", F.coalesce("copied", F.array().cast("array<binary>")))

    def copied_span(span: Column) -> Column:
        return F.array_contains("copied", span["digest"])

    def number(condition) -> Column:
        return F.size(F.filter("found", condition)).cast("long")

    extra = len(KINDS)
    listed = F.filter("found", lambda span: (span["kind"] < extra) | ~copied_span(span))
    names = F.array(*map(F.lit, [*KINDS, OWNED]))
    return judged.select(
        "doc_id", *_COUNTS, "base_sha256",
        F.array_join(F.transform(listed, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ",").alias("spans"),
        number(lambda span: (span["kind"] == extra) & ~copied_span(span)).alias("n_owned"),
        number(lambda span: span["live"] & ~copied_span(span)).alias("n_live"),
        number(lambda span: (span["kind"] < extra) & copied_span(span)).alias("n_copied"))
