"""Prepare a text corpus for training: from raw documents to packed sequences.

``STAGES`` run in order; each gets what the one before kept, written as Parquet and read again, so a
lost executor or a restart never repeats earlier stages.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm import decontamination, jobs, language, lines, packing, similar
from ledgerlink.session import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; those without a letter go.  A missing ``lang`` is filled in.

    Without labels to learn from, the language stays ``und`` and the documents stay too.
    """
    network = language.fit_network(docs, ~jobs.held_out())
    found = language.identify(docs.select(F.struct("*").alias("row"), "text"), network, id_column="row")
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    written = (F.col("lang_pred") != language.UNKNOWN) | F.col("row.text").rlike(r"\p{L}")
    return found.where(written).select(*[lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with no other line go."""
    kept = lines.remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.char_length("text").cast(dict(docs.dtypes)["n_chars"])).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    last = 2**63 - 1  # stands for a missing id: such documents only stay if no other resembles them
    keyed = docs.select(F.struct("*").alias("row"), F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("id"), F.xxhash64("text").alias("text")).alias("key"))
    groups = similar.group_similar(keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    stays = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key"))
    return keyed.join(stays, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages don't make up to 5% or more."""
    found = decontamination.find_benchmark(docs, jobs.table(spark, sf_dir, "benchmark")).where(decontamination.is_contaminated())
    bad = found.select(F.col("doc_id").alias("bad_id"), "text_hash")
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["text_hash"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2048 token ids, one row per piece of a document."""
    return packing.pack(docs, jobs.tokenizer_file(), 2048)


STAGES = [
    ("language identification", keep_known_languages),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicate join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; the packed pieces."""
    place = work_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
