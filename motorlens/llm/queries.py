"""The corpus operators over a folder of tables, each as a function of ``(spark, tables)``.

Tables are ``<tables>/<name>.parquet``: ``documents`` (``doc_id``, ``text``),
``labels`` (``doc_id``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and
``pages`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm import decontamination, exact, packing, pii, quality, secrets, simhash, substrings, toxicity, warc
from motorlens.sources.files import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"


def held_out(doc_id: str) -> Column:
    """A fifth of all documents, by id, that nothing is learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and spans."""
    return pii.personal_data_summary(pii.find_personal_data(read_table(spark, tables, "documents")))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document; a fifth of them is held out from learning."""
    scored = toxicity.toxicity_scores(
        read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), ~held_out("doc_id"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def benchmark_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain benchmark passages, with the item and place."""
    return decontamination.contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words, how many repeated passages take away, and a hash of the rest."""
    kept = substrings.without_repeats(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in all documents."""
    return secrets.find_secrets(read_table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into token sequences; a checksum stands for each piece's ids."""
    pieces = packing.pack(read_table(spark, tables, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    return quality.quality_verdicts(read_table(spark, tables, "documents")).drop("cleaned_text")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written as web archives and read back."""
    return warc.archive_round_trip(read_table(spark, tables, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document and which copies it has. Half of the table is taken as stored before, the other half as delivered now."""
    docs = read_table(spark, tables, "documents")
    before = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    found = exact.exact_duplicates(docs.filter(~before), exact.take_snapshot(docs.filter(before)))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
