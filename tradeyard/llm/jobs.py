"""Training-text jobs over a folder of Parquet tables: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.llm import contamination, forest, html, infill, jaccard, language, packing, token_files, toxicity, wordpiece
from tradeyard.session import new_work_dir
from tradeyard.sinks.stage import staged


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from models that have not seen a quarter of them."""
    return language.identify_languages(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences, with a checksum of each piece."""
    pieces = packing.pack_documents(table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, exact or slightly edited."""
    return contamination.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, from a model that has not seen a fifth of the labels."""
    return toxicity.score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 % or more."""
    return jaccard.jaccard_components(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_pages(table(spark, root, "pages"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and word-piece tokens of every document."""
    return wordpiece.count_tokens(table(spark, root, "documents"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return forest.link_vectors(table(spark, root, "embeddings"))


def write_documents(spark: SparkSession, root: str) -> str:
    """Write the token ids of all documents to a new folder, which is returned."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), path)
    return path


def coded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document lies in the coded token files, with a checksum of the ids read back."""
    documents = token_files.read_token_files(spark, write_documents(spark, root))
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def infill_examples(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents: their cuts, and digests of the example and of the text rebuilt from it."""
    stored = staged(infill.text_frames(table(spark, root, "documents")), "text-frames")
    made = infill.fill_in_middle(stored).withColumn("digests", infill.digests("output", "form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("digests.output").alias("output_sha256"), F.col("digests.restored").alias("restored_sha256")
    )
