"""Content-addressed web archive.

A WARC record is a header and a block.  Many pages have the same block, so the archive keeps two
tables: ``payloads`` holds the bytes of each distinct payload once, under its SHA-256, and
``headers`` holds the exact header bytes of every record with the digest of its payload.  Reading
joins the two, after recomputing the digest of every stored payload.

The record with the smallest id among those of one payload is the ``response``; the others are
``revisit`` records, whose own block is empty and which name that response.

Defined cases: null html is an empty payload; a null url leaves out the target line, and line
breaks in a url are percent-encoded; null ids count as larger than any id; rows that repeat an id
and its payload are written as often as they occur, all of one type; an empty table gives an
empty archive; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC headers write it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), HEX32, BASE32)


def _line(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _header(date: str) -> Column:
    revisit = F.col("refers_to").isNotNull()
    record = lambda c: F.concat(F.lit("<urn:page:"), c, F.lit(">"))
    return F.encode(F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", record(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("WARC-Refers-To", record(F.col("refers_to").cast("string"))),
        _line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _line("Content-Type", F.lit("text/html")),
        _line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
    ), "UTF-8")


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``page_id, url, html`` in the new folder ``folder``."""
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    # Equal payloads meet in each task first, so a page with very many copies is moved once a task.
    (rows.groupBy("sha256").agg(F.min("page_id").alias("first_id"), F.first("payload").alias("payload"))
     .write.parquet(f"{folder}/payloads"))
    firsts = spark.read.parquet(f"{folder}/payloads").select("sha256", "first_id")
    digests = rows.select("page_id", "url", "sha256", base32_sha1(F.col("payload")).alias("sha1"), F.length("payload").alias("size"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    (digests.join(firsts, "sha256").withColumn("refers_to", refers_to).select("sha256", _header(date).alias("header"))
     .write.parquet(f"{folder}/headers"))


def _field(header: Column, name: str, pattern: str = r"([^\r]*)") -> Column:
    found = F.regexp_extract(header, rf"\r\n{name}: {pattern}\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive, rebuilt from its two tables.

    ``record`` has the original bytes, ``payload`` the full payload also for a revisit; beside them
    stand the fields of the header.  A payload whose bytes don't have their digest stops the read.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    sound = F.unhex(F.sha2("payload", 256)) == F.col("sha256")
    payloads = stored.select(
        "sha256", F.when(sound, F.col("payload")).otherwise(F.raise_error(F.lit("a stored payload is damaged")).cast("binary")).alias("payload")
    ).select("sha256", "payload", F.length("payload").cast("long").alias("payload_bytes"))
    text = F.decode("header", "UTF-8")
    kind = _field(text, "WARC-Type")
    block = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return spark.read.parquet(f"{folder}/headers").join(payloads, "sha256").select(
        _field(text, "WARC-Record-ID", "<urn:page:([^>]*)>").alias("record_id"),
        kind.alias("record_type"),
        _field(text, "WARC-Refers-To", "<urn:page:([^>]*)>").alias("refers_to"),
        _field(text, "WARC-Target-URI").alias("url"),
        F.substring(_field(text, "WARC-Payload-Digest"), 6, 32).alias("payload_digest"),
        "payload_bytes", "payload", F.concat("header", block, F.lit(b"\r\n\r\n")).alias("record"),
    )
