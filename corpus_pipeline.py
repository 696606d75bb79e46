"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, root)``, where
``docs`` holds what the stage before it kept and ``root`` the side tables, and returns
a DataFrame. ``run`` writes each stage's result as Parquet in the shared work folder
and reads it back, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeyard.llm import contamination, jaccard, language, packing, toxicity
from tradeyard.llm.jobs import table
from tradeyard.sinks.stage import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return toxicity.drop_toxic(docs, table(spark, root, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return language.drop_foreign(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return jaccard.drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return contamination.drop_contaminated(docs, table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
