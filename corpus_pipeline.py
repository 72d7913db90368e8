"""From raw documents to packed training sequences.

``STAGES`` lists the steps in their order. Each takes ``(spark, docs,
sf_dir)``, where ``docs`` is what the step before kept and ``sf_dir`` the
folder of tables, and returns the documents it keeps with all their columns;
the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm import decontamination, packing, queries, secrets, simhash, texts, toxicity
from motorlens.sources.files import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored as toxic go."""
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"), ~queries.held_out("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays.

    Rows that repeat an id count as one document, and a row without an id stays.
    """
    groups = simhash.near_duplicates(docs)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_kept"))
    return docs.join(first, F.col("doc_id") == F.col("_kept"), "left_semi").unionByName(docs.filter("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a benchmark passage go."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Credentials are masked in the text; every document stays."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rest is packed into token sequences."""
    return packing.pack(docs, queries.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = texts.stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
