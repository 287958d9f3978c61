"""Key comparison of two sides in one shuffle.

Both sides are reduced to ``(key, survivor)`` rows, stacked, and grouped by key
once.  The survivor of a side is the ``min`` of a struct whose leading fields
encode that side's sort order (a null flag before each value, so nulls sort
last; descending times are negated), followed by the payload columns.  ``min``
is computed map-side before the shuffle, so a hot key -- for instance all the
rows without a reference -- costs one row per map partition, not one task
holding all of them.  Grouping puts every null key in one group, which gives
the null-equals-null matching of the source system.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.config import Status
from ledgerlink.functions.dates import epoch_micros


@dataclass(frozen=True)
class OrderTerm:
    """One term of a survivor order: a column, its kind, and its direction.

    ``kind`` is 'time' (TIMESTAMP_NTZ), 'number' or 'text'; text can only
    ascend, which is all the reconciliation orders need.
    """

    column: Column
    kind: str = "text"
    descending: bool = False


def survivor_struct(order: list[OrderTerm], payload: dict[str, Column]) -> Column:
    """Struct whose ``min`` is the first row in ``order`` (nulls last), carrying ``payload``."""
    fields = []
    for i, term in enumerate(order):
        value = term.column
        if term.kind == "time":
            value = epoch_micros(value)
        if term.descending:
            if term.kind == "text":
                raise ValueError("descending text order is not supported in a survivor struct")
            value = -value
        fields += [value.isNull().alias(f"_n{i}"), value.alias(f"_o{i}")]
    fields += [c.alias(name) for name, c in payload.items()]
    return F.struct(*fields)


def key_table(gl: DataFrame, downstream: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(*by, key, g, d)``: one row per distinct key of either side with each side's survivor.

    ``gl`` has columns ``*by, key, g`` and ``downstream`` has ``*by, key, d``; a
    side's survivor is null when the key is absent from that side.  ``by``
    compares several scopes (months, products) in the same single shuffle.
    """
    g_type = gl.schema["g"].dataType
    d_type = downstream.schema["d"].dataType
    cols = [*by, "key"]
    stacked = gl.select(*cols, "g", F.lit(None).cast(d_type).alias("d")).unionByName(
        downstream.select(*cols, F.lit(None).cast(g_type).alias("g"), "d")
    )
    return stacked.groupBy(*cols).agg(F.min("g").alias("g"), F.min("d").alias("d"))


def match_status(in_gl: Column, in_downstream: Column) -> Column:
    """Status text of a key from its presence on each side (null if on neither)."""
    return (
        F.when(in_gl & in_downstream, F.lit(Status.MATCHED))
        .when(in_downstream, F.lit(Status.DOWNSTREAM_ONLY))
        .when(in_gl, F.lit(Status.GL_ONLY))
    )


def with_status(keys: DataFrame) -> DataFrame:
    """``key_table`` rows with ``Status_Compare``."""
    return keys.withColumn("Status_Compare", match_status(F.col("g").isNotNull(), F.col("d").isNotNull()))
