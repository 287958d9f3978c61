"""Why references fail to reconcile.

One scan of all tables says for each key how near to the scope of the batch either side has it.  That
alone settles which keys are breaks, and which of them only lie in another period, account or product.
What other evidence there is on the remaining breaks is stacked with them, ranked, and reduced to the
best cause in one grouped minimum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.config import ReconParams, Status
from ledgerlink.functions.text import comparison_key
from ledgerlink.operators.filters import in_period
from ledgerlink.plans import extract
from ledgerlink.plans.analysis import near_miss_references
from ledgerlink.plans.corrections import described_references
from ledgerlink.plans.reports import Comparison
from ledgerlink.session import shared_dir
from ledgerlink.sources.tables import Sources

# Best explanation first; the last one explains nothing.
CAUSES = ("no_reference", "other_period", "other_scope", "mistyped", "in_description", "unexplained")
IN_BATCH, IN_OTHER_PERIOD, IN_OTHER_SCOPE = 0, 1, 2


def key_reach(src: Sources, params: ReconParams) -> DataFrame:
    """``key, g, d``: the nearest reach at which the ledger and the downstream side have each key, else null."""

    def reach(scope: Column, period: Column) -> Column:
        return F.when(scope & period, IN_BATCH).when(scope, IN_OTHER_PERIOD).otherwise(IN_OTHER_SCOPE)

    none = F.lit(None).cast("int")
    gl_period = in_period("journal_date", params.start, params.end, params.gl_end_inclusive)
    gl = extract.journal_lines(src.journal, src.journalitem).select(
        comparison_key("reference_no").alias("key"), reach(F.col("fl_account") == params.account, gl_period).alias("g"), none.alias("d"))
    ds_period = in_period("request_datetime", params.start, params.end, params.downstream_end_inclusive)
    ours = F.col("product_id").isNotNull() if params.products is None else F.coalesce(F.col("product_id").isin(*params.products), F.lit(False))
    ds = extract.downstream_scope(src, params.at_any_time(), src.account_created).where("_req.valid").select(
        comparison_key(F.col("_req.nomor_referensi")).alias("key"), none.alias("g"), reach(ours, ds_period).alias("d"))
    return gl.unionByName(ds).groupBy("key").agg(F.min("g").alias("g"), F.min("d").alias("d"))


def break_causes(src: Sources, params: ReconParams) -> DataFrame:
    """``key, Status_Compare, cause`` of every reference that fails to reconcile."""
    shared_dir(src.journal.sparkSession)
    in_gl, in_ds = (F.coalesce(F.col(side) == IN_BATCH, F.lit(False)) for side in ("g", "d"))
    # Only the breaks go on; they are kept, since four kinds of evidence read them.
    breaks = key_reach(src, params).where(in_gl != in_ds).select(
        "key", F.when(in_ds, Status.DOWNSTREAM_ONLY).otherwise(Status.GL_ONLY).alias("Status_Compare"),
        F.when(in_ds, F.col("g")).otherwise(F.col("d")).alias("elsewhere")).checkpoint()
    ds_only = F.col("Status_Compare") == Status.DOWNSTREAM_ONLY
    cmp = Comparison(breaks.select("key", F.when(~ds_only, F.lit(True)).alias("g"), F.when(ds_only, F.lit(True)).alias("d")))

    def evidence(rows: DataFrame, key: str, status: str, cause: str) -> DataFrame:
        return rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.lit(status).alias("Status_Compare"), F.lit(CAUSES.index(cause)).alias("rank"))

    known = F.when(F.col("key").isNull() | (F.col("key") == ""), CAUSES.index("no_reference")).otherwise(
        F.coalesce("elsewhere", F.lit(CAUSES.index("unexplained"))))  # IN_OTHER_PERIOD and IN_OTHER_SCOPE are ranks, too
    near, described = near_miss_references(cmp), described_references(extract.gl_extract(src, params), cmp)
    ranked = breaks.select("key", "Status_Compare", known.alias("rank"))
    for rows, cause in ((near, "mistyped"), (described, "in_description")):
        ranked = ranked.unionByName(evidence(rows, "downstream_key", Status.DOWNSTREAM_ONLY, cause)).unionByName(evidence(rows, "gl_key", Status.GL_ONLY, cause))
    best = ranked.groupBy("key", "Status_Compare").agg(F.min("rank").alias("rank"))
    return best.select("key", "Status_Compare", F.array(*map(F.lit, CAUSES))[F.col("rank")].alias("cause"))
