"""Find benchmark passages in training documents.

A *window* is ``size`` consecutive words of a benchmark item; an item with fewer words is one window.
Every document word inside an exact occurrence of a window is *hit*.

The search is a prefix-filtered join.  A document that contains a window contains each of its words,
so it is enough to look for the one that is rarest in the documents.  Where that word stands, the
window could only begin ``place`` words before it; if it fits into the document there (position and
length bounds), the words are compared one by one.  Documents are read twice: once to count the
benchmark's words, once to search.  Only words that begin a search leave the scan, so the shuffle
carries a row per document and a row per occurrence.

The windows are broadcast in blocks of at most ``block_bytes``; a benchmark of any size is searched,
with one pass over the documents for each block.

Defined cases: a null text has no words and no hits; null ids are ids like any other; rows that
repeat an id and its text each get their result; null item texts and items without words are left
out, and an item without an id counts its hits but is not listed; an empty benchmark hits nothing;
other columns of both tables are ignored.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.session import shared_dir

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_BYTES = 16 << 20


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    # lower() would also change other capitals, so it only serves texts that have none.
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lower, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``window`` (its words) and ``items``: the ids of the items that hold it."""
    item = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    windows = item.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def _with_rarest_word(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Adds ``word`` and its ``place``; windows with a word that no document has are left out."""
    in_windows = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    vocabulary = in_windows.select("word").distinct()
    found = documents.select(F.explode(words(F.col("text"))).alias("word")).join(F.broadcast(vocabulary), "word").groupBy("word").count()
    rated = in_windows.join(found, "word", "left")
    return (rated.groupBy("window").agg(
        F.first("items").alias("items"), F.count("count").alias("known"),
        F.min(F.struct("count", "place", "word")).alias("rarest"))
        .where(F.col("known") == F.size("window")).select("window", "items", "rarest.word", "rarest.place"))


def _search(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """An opening row (``start`` 0) for every document and a row per occurrence of a window."""
    opening = windows.sparkSession.range(1).select(
        F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"), F.lit("").alias("word"), F.lit(0).alias("place"))
    text = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("w"))
    # An empty word before the first one meets the opening row.
    placed = text.select("doc_id", "text_hash", "w", F.posexplode(F.concat(F.array(F.lit("")), "w")).alias("at", "word"))
    start, length = F.col("at") - F.col("place"), F.size("window")
    fits = (start >= 1) & (start + length - 1 <= F.size("w"))
    same = F.when(fits, F.slice("w", F.greatest(start, F.lit(1)), length) == F.col("window"))
    return placed.join(F.broadcast(windows.unionByName(opening)), "word").where((F.col("at") == 0) | same).select(
        "doc_id", "text_hash", F.size("w").alias("n_words"), start.alias("start"), (start + length).alias("end"), "items")


def find_benchmark(documents: DataFrame, benchmark: DataFrame, size: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, text_hash, n_words, n_hit, items`` per document; ``text_hash`` is ``xxhash64(text)``."""
    shared_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    plain = benchmark_windows(benchmark, size).checkpoint()
    measure = lambda df: df.agg(F.sum(64 + 24 * F.size("window") + F.octet_length(F.concat_ws("", "window")) + F.octet_length(F.concat_ws("", "items")))).first()[0] or 0
    blocks = 1 + measure(plain) // block_bytes
    part = lambda i: plain.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i)
    rated = reduce(DataFrame.unionByName, [_with_rarest_word(part(i), documents) for i in range(blocks)]).checkpoint()
    found = reduce(DataFrame.unionByName, [_search(documents, rated.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i)) for i in range(blocks)])

    document = ["doc_id", "text_hash"]
    by_start = found.groupBy(*document, "n_words", "start").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("rows"), F.flatten(F.collect_set("items")).alias("items"))
    before = F.max("end").over(Window.partitionBy(*document).orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    # Equal rows were searched together; each gets its own result again.  Every block opens every row once.
    copies = F.explode(F.sequence(F.lit(1), (F.col("opened") / blocks).cast("int")))
    return (by_start.withColumn("new", new).groupBy(*document).agg(
        F.first("n_words").cast("long").alias("n_words"), F.sum("new").cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"), F.sum(F.when(F.col("start") == 0, F.col("rows"))).alias("opened"))
        .select(*document, "n_words", "n_hit", "items", copies.alias("copy")).drop("copy"))


def is_contaminated(min_percent: int = 5) -> Column:
    """Whether at least ``min_percent`` of a document's words are hit."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))
