"""Gap-free row numbers 1..N in a total order, without a single-task window.

A window with no partition key moves every row into one task.  Instead the
rows are range-partitioned on the sort order and sorted inside each partition;
each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper 31 bits, record
number in the lower 33), and the partitions' row counts -- one small row per
partition, a size bounded by the partition count -- are turned into running
offsets and broadcast back.

The sorted rows are checkpointed to the shared folder first.  Range bounds are
sampled per physical plan, so two independent evaluations could split rows
differently; reading both the counts and the rows from the same checkpoint
makes the numbering consistent and lets it survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.session import shared_dir

_RECORD_BITS = 33


def sort_spec(column, descending: bool = False) -> Column:
    """Ascending or descending sort on a column, nulls last either way."""
    c = F.col(column) if isinstance(column, str) else column
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def number_rows(df: DataFrame, order: list[Column], name: str = "No", partitions: int | None = None,
                group: str | None = None) -> DataFrame:
    """``df`` with a bigint column ``name`` numbering its rows 1..N in ``order``.

    With ``group``, numbering restarts at 1 for each value of that column, so
    several outputs can be numbered in one shuffle.  The result keeps the
    range partitioning: each partition holds consecutive numbers in order, so
    it can be written out in order without sorting again.  ``order`` must be a total
    order over the rows (within a group) for the numbering to be unique; rows
    that tie get consecutive numbers in an unspecified order.
    """
    spark = df.sparkSession
    shared_dir(spark)
    full = ([sort_spec(group)] if group else []) + list(order)
    ranged = df.repartitionByRange(partitions, *full) if partitions else df.repartitionByRange(*full)
    staged = (
        ranged.sortWithinPartitions(*full)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    with_pos = staged.withColumn("_part", F.shiftright("_row_id", _RECORD_BITS)).withColumn(
        "_pos", F.col("_row_id").bitwiseAND((1 << _RECORD_BITS) - 1)
    )
    keys = ["_part"] + ([group] if group else [])
    counts = with_pos.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if group:
        before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)],
        "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    # One row per partition (and group): its size is bounded by the partition count.
    cond = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)]
    joined = with_pos.join(F.broadcast(offsets), cond)
    numbered = joined.withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long"))
    return numbered.drop("_row_id", "_part", "_pos", "_first", "_offset", *[f"_o{i}" for i in range(len(keys))])
