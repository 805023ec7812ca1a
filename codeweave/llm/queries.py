"""The corpus operators applied to whole tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeweave.llm import (decontamination, filter_audit, licenses, neighbours, packing, secrets, simhash, spelling,
                           substrings, suffixes, toxicity, url_rules)
from codeweave.session import ship_package


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licence notices of every document."""
    return licenses.license_report(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for measuring."""
    return toxicity.score_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.fingerprint_report(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, up to a fifth of their words edited."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_run_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that a run of 20 words repeats from earlier text, removed."""
    return substrings.removal_report(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.neighbour_report(_table(spark, tables_dir, "embeddings"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_rules.url_report(_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return suffixes.passage_report(_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five document filters removes, for every source, order of use and step."""
    return filter_audit.audit_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the documents, some of them damaged on purpose, with the common word that each stands for."""
    return spelling.variant_report(_table(spark, tables_dir, "documents"), damage=31)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, and whether other owners hold them too."""
    return secrets.secret_report(_table(spark, tables_dir, "documents"))
