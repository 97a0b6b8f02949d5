"""Cleaning a training corpus in five stages, from raw documents to token ids.

Each stage takes (spark, documents, folder of the tables) and returns a
DataFrame. All but the last keep the columns of ``documents``. ``run`` writes
the result of a stage as Parquet and reads it again for the next one. More
columns than the usual ones, whatever their names, are carried along.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import bpe, decontaminate, line_templates, near_duplicates, queries, toxicity
from starcast.session import shared_dir

_SCORE = "__toxicity"


def _like(documents: DataFrame, source: DataFrame) -> DataFrame:
    """The columns of ``source``; ``n_chars`` follows the text where a stage changed it."""
    return documents.select(*[F.length("text").cast("bigint").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in source.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity is 0.7 or more. A null or empty text is harmless; a null id matches no label."""
    labelled = queries.labelled_texts(docs, queries.read_table(spark, sf_dir, "labels"), "toxic")
    model = toxicity.train(labelled, texts=docs.select(F.col("doc_id").alias("id"), "text"))
    scored = toxicity.score(docs, model, keep=docs.columns, score_column=_SCORE)
    return scored.filter(F.col(_SCORE) < queries.TOXIC_THRESHOLD).drop(_SCORE)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of the texts that recur across documents; every document stays, if need be with an empty text."""
    return _like(line_templates.drop_recurring_lines(docs, count_column=None), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id. Texts without words stay."""
    groups = near_duplicates.near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(groups, docs["doc_id"].eqNullSafe(groups["doc_id"]), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage. Those without a text or an id stay."""
    found = decontaminate.find_overlaps(docs, queries.read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of their decoding."""
    return bpe.encode_documents(docs, bpe.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("recurring_lines", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_overlaps", drop_contaminated),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
