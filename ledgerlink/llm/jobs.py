"""Ready-made jobs over the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` of a folder.

Each takes ``(spark, folder)``, applies one operator to the whole table and returns a compact
result: ids, counts and digests of what the operator produced.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm import archive, copies, decontamination, html, language, lines, packing, passages, pseudo_likelihood, quality, similar, vector_codes
from ledgerlink.session import work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> F.Column:
    """Documents that language identification never learns from: a fixed quarter by the CRC of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of at most 2048 token ids; one row per piece."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file(), 2048)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and the decision to keep, per document."""
    documents = table(spark, folder, "documents")
    return quality.judge(documents, quality.fit_field(documents, table(spark, folder, "labels")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as a content-addressed WARC archive, read it back and list its records."""
    pages = table(spark, folder, "pages")
    place = work_path(spark, f"archive-{uuid.uuid4().hex}")
    archive.write_archive(pages, place)
    kind = dict(pages.dtypes)["page_id"]
    return archive.read_archive(spark, place).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a masked model of the same corpus."""
    documents = table(spark, folder, "documents")
    return pseudo_likelihood.score(documents, pseudo_likelihood.fit_model(documents))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out quarter."""
    documents = table(spark, folder, "documents")
    found = language.identify(documents, language.fit_network(documents, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of 13 words in every document, and whether they make up 5% of it."""
    found = decontamination.find_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words that already occur earlier."""
    kept = passages.remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar.group_similar(table(spark, folder, "documents"), size=4, percent=85)


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one already has, exactly or nearly."""
    return lines.remove_repeated_lines(table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html.extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all embeddings, with the error of each and of its label."""
    coded = vector_codes.add_label_errors(vector_codes.compress(table(spark, folder, "embeddings")))
    return coded.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one of equal text that stays: that with the largest id."""
    return copies.find_copies(table(spark, folder, "documents"))
