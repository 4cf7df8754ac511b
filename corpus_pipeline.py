"""Prepares a training corpus: five stages over a table of documents.

Each stage takes (spark, docs, root) and returns the documents that go on to the next one.
``root`` is the folder of the tables that stages look up (labels, benchmark). The result of
every stage is written to the cluster's shared folder and read again, so that a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbook.llm import bpe, decontaminate, neardup, secrets, toxicity
from tickbook.llm.links import stored


def _bundled(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns as one, so that no result can replace any of them."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))


def _as_before(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of bundled documents with the columns of ``docs``."""
    return found.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_rest").getField(c).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the compression classifier doesn't find toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = toxicity.score_texts(docs, model, column="_toxicity")
    return scored.where(~toxicity.is_toxic(F.col("_toxicity"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    return neardup.drop_near_duplicates(docs).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth comes from the benchmark; null and empty texts stay."""
    found = decontaminate.find_benchmark(_bundled(docs), spark.read.parquet(f"{root}/benchmark.parquet"))
    return _as_before(found.where(~decontaminate.is_contaminated(F.col("n_words"), F.col("n_hit"))), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of each secret in their texts; null stays null."""
    return _as_before(secrets.find_secrets(_bundled(docs), redact=True), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's doc_id with its token ids and their number."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs.select("doc_id", "text"), path, drop_text=True).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("redact_secrets", redact_secrets),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
