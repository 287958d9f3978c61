"""Analyses built on the extracts and the key comparison.

Each function takes DataFrames (extracts, comparisons or source tables) and
returns a DataFrame; none collects rows to the driver.  Grouped counts use
map-side partial aggregation, so a hot key (the null reference, a settlement
account) costs one row per map partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.config import ReconParams, Status
from ledgerlink.functions.dates import ntz_literal
from ledgerlink.functions.json import parse_fields
from ledgerlink.functions.text import comparison_key, fold_key, null_tokens, strip_whitespace
from ledgerlink.operators.compare import with_status
from ledgerlink.operators.joins import anti_join_null_safe, key_presence, union_event_histories
from ledgerlink.operators.numbering import number_rows, sort_spec
from ledgerlink.plans import extract
from ledgerlink.plans.reports import Comparison, compare, downstream_side
from ledgerlink.sources.tables import Sources


# ---- calendar helpers ---------------------------------------------------------

def month_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """First days of the months from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _label(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m")


def _next_month(ts: dt.datetime) -> dt.datetime:
    return dt.datetime(ts.year + (ts.month == 12), 1 if ts.month == 12 else ts.month + 1, 1)


def _month_labels(months: list[dt.datetime]) -> list[str]:
    return [_label(m) for m in months]


def _closed_month_tags(ts: Column) -> Column:
    """Months whose closed period [first day, first day of next month] holds ``ts``.

    A time exactly at midnight on the first of a month also belongs to the
    month before, because the downstream period includes its end.
    """
    own = F.date_format(ts, "yyyy-MM")
    at_start = ts == F.date_trunc("MM", ts).cast("timestamp_ntz")
    prev = F.date_format(F.add_months(F.to_date(ts), -1), "yyyy-MM")
    return F.when(at_start, F.array(own, prev)).otherwise(F.array(own))


def _span(months: list[dt.datetime]) -> tuple[dt.datetime, dt.datetime]:
    return months[0], _next_month(months[-1])


def monthly_extracts(src: Sources, params: ReconParams, months: list[dt.datetime]) -> tuple[DataFrame, DataFrame]:
    """GL and downstream extracts of several months at once, tagged with ``month``.

    One scan of each source covers the whole span; each row is tagged with the
    month(s) whose own period holds it (GL: half open, one month; downstream:
    closed, so a request at midnight on the 1st belongs to two months).
    """
    labels = _month_labels(months)
    start, end = _span(months)
    span = params.with_period(start, end)
    gl = extract.gl_extract(src, span).withColumn("month", F.date_format("JOURNALDATE", "yyyy-MM"))
    ds = extract.downstream_extract(src, span)
    ds = ds.withColumn("month", F.explode(_closed_month_tags(F.col("request_datetime"))))
    return gl.where(F.col("month").isin(*labels)), ds.where(F.col("month").isin(*labels))


def _months_frame(spark, labels: list[str]) -> DataFrame:
    return spark.createDataFrame([(m,) for m in labels], "month string")


# ---- comparison-derived reports -------------------------------------------------

def keep_first_per_key(ds: DataFrame) -> DataFrame:
    """One row per normalised downstream key, as the report shows it: its newest request, with a fixed tie order.

    Spellings of a missing value are null before rows are compared.
    """
    side = downstream_side(ds)
    best = side.groupBy("key").agg(F.min("d").alias("d"))
    return best.select(
        "key",
        F.col("d.at").alias("request_datetime"),
        F.col("d.fwd").alias("nomor_referensi_fwd"),
        F.col("d.branch").alias("branch_code"),
        F.col("d.desc").alias("keterangan"),
    )


def sequence_number(first_rows: DataFrame) -> DataFrame:
    """Number survivor rows 1..N by request time descending, then key (nulls last)."""
    numbered = number_rows(first_rows, [sort_spec("request_datetime", descending=True), sort_spec("key")])
    return numbered.select("No", "key", "request_datetime")


def newest_first(ds: DataFrame) -> DataFrame:
    """Downstream rows with ``pos`` 1..N, request time never increasing as pos grows.

    Ties are broken by a hash of the whole row, which spreads them over range
    partitions and is the same when a task runs again.
    """
    rows = ds.withColumn("_spread", F.xxhash64(*ds.columns)).select("request_datetime", "event_id", "nomor_referensi", "_spread")
    order = [sort_spec("request_datetime", descending=True), sort_spec("event_id"), sort_spec("nomor_referensi"),
             sort_spec("_spread")]
    return number_rows(rows, order, "pos").select("pos", "request_datetime", "event_id", "nomor_referensi")


def match_status_table(cmp: Comparison) -> DataFrame:
    """Every distinct key of either side with its status."""
    return with_status(cmp.keys).select("key", "Status_Compare")


def key_difference(cmp: Comparison) -> DataFrame:
    """GL keys with no downstream counterpart (null equals null)."""
    return cmp.keys.where(F.col("g").isNotNull() & F.col("d").isNull()).select("key")


def existence_join(ds: DataFrame, gl: DataFrame) -> DataFrame:
    """Each downstream row with ``in_gl``: its key occurs among the GL keys (never multiplies rows)."""
    probe = ds.select("event_id", "request_datetime", comparison_key("nomor_referensi").alias("key"))
    keys = gl.select(comparison_key("REFERENCE_NO").alias("key"))
    return key_presence(probe, keys, "key", "in_gl").select("event_id", "request_datetime", "key", "in_gl")


def gl_anti_join(gl: DataFrame, ds: DataFrame) -> DataFrame:
    """GL rows whose key does not occur downstream (null equals null; repeats kept)."""
    probe = gl.select("JOURNAL_NO", "JOURNALDATE", "REFERENCE_NO", comparison_key("REFERENCE_NO").alias("key"), "DESCRIPTION")
    keys = ds.select(comparison_key("nomor_referensi").alias("key"))
    return anti_join_null_safe(probe, keys, "key")


def reconciliation_counts(gl: DataFrame, ds: DataFrame, params: ReconParams) -> DataFrame:
    """Row, null-key and distinct-key counts of both extracts, and downstream rows at the end time.

    Both extracts are stacked once and grouped by key (map-side partial
    aggregation; the null key is one group) into per-key row counts and side
    flags; one more aggregate sums those.  This reads each extract once and,
    unlike two distinct aggregates, does not duplicate rows.
    """
    g = gl.select(F.lit(1).alias("_g"), F.lit(0).alias("_d"), comparison_key("REFERENCE_NO").alias("k"),
                  F.lit(False).alias("_at_end"))
    at_end = F.coalesce(F.col("request_datetime") == ntz_literal(params.end), F.lit(False))
    d = ds.select(F.lit(0).alias("_g"), F.lit(1).alias("_d"), comparison_key("nomor_referensi").alias("k"),
                  at_end.alias("_at_end"))
    per_key = g.unionByName(d).groupBy("k").agg(
        F.sum("_g").alias("_gl_rows"), F.sum("_d").alias("_ds_rows"), F.count_if("_at_end").alias("_at_end"))
    null_key = F.col("k").isNull()
    out = per_key.agg(
        F.sum("_gl_rows").alias("gl_rows"),
        F.sum(F.when(null_key, F.col("_gl_rows"))).alias("gl_null_keys"),
        F.count_if(F.col("_gl_rows") > 0).alias("gl_distinct_keys"),
        F.sum("_ds_rows").alias("downstream_rows"),
        F.sum(F.when(null_key, F.col("_ds_rows"))).alias("downstream_null_keys"),
        F.count_if(F.col("_ds_rows") > 0).alias("downstream_distinct_keys"),
        F.sum("_at_end").alias("downstream_at_end"),
    )
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in out.columns])


def unmatched_rows(gl: DataFrame, ds: DataFrame) -> DataFrame:
    """Keys without a counterpart when a missing reference matches nothing, with the rows they have.

    The null key is then a break on each side that has it, instead of hiding those of the other side.
    """
    g = gl.select(comparison_key("REFERENCE_NO").alias("key"), F.lit(1).alias("_g"), F.lit(0).alias("_d"))
    d = ds.select(comparison_key("nomor_referensi").alias("key"), F.lit(0).alias("_g"), F.lit(1).alias("_d"))
    per_key = g.unionByName(d).groupBy("key").agg(F.sum("_g").alias("_g"), F.sum("_d").alias("_d"))

    def open_on(side: str, other: str, status: str) -> Column:
        return F.when((F.col(side) > 0) & (F.col("key").isNull() | (F.col(other) == 0)),
                      F.struct(F.lit(status).alias("Status_Compare"), F.col(side).alias("rows")))

    sides = F.array_compact(F.array(open_on("_d", "_g", Status.DOWNSTREAM_ONLY), open_on("_g", "_d", Status.GL_ONLY)))
    return per_key.select("key", F.inline(sides))


def daily_reconciliation_counts(cmp: Comparison) -> DataFrame:
    """Report rows per day of their survivor's time and status."""
    ds = cmp.downstream_rows().select(F.to_date("_at").alias("day"), "Status_Compare")
    gl = cmp.gl_rows().select(F.to_date("_at").alias("day"), "Status_Compare")
    return ds.unionByName(gl).groupBy("day", "Status_Compare").agg(F.count(F.lit(1)).alias("keys"))


def daily_open_backlog(gl: DataFrame, ds: DataFrame) -> DataFrame:
    """How many references still wait for their counterpart at the end of each day.

    A reference appears on each side on the day of its earliest row there, and waits from the earlier
    day to the later one.  Null keys are left out.
    """
    g = gl.select(comparison_key("REFERENCE_NO").alias("key"), F.to_date("JOURNALDATE").alias("posted"))
    d = ds.select(comparison_key("nomor_referensi").alias("key"), F.to_date("request_datetime").alias("requested"))
    keys = g.unionByName(d, allowMissingColumns=True).where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("posted").alias("posted"), F.min("requested").alias("requested"))
    waits = ~F.col("posted").eqNullSafe(F.col("requested"))
    first = F.least("posted", "requested")

    def change(own: str) -> Column:
        """What a key does to the counts on the day when it appears on one side."""
        opens = waits & (F.col(own) == first)
        clears = waits & ~opens
        one = lambda condition: F.coalesce(condition.cast("long"), F.lit(0).cast("long"))
        return F.when(F.col(own).isNotNull(), F.struct(
            F.col(own).alias("day"), one(opens).alias("opened"), one(clears).alias("cleared"),
            (one(opens) if own == "requested" else -one(clears)).alias("_ledger"), (one(opens) if own == "posted" else -one(clears)).alias("_downstream")))

    days = keys.select(F.inline(F.array_compact(F.array(change("posted"), change("requested"))))).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("opened", "cleared", "_ledger", "_downstream")])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day of the calendar
    return days.select("day", F.sum("_ledger").over(so_far).alias("awaiting_ledger"), F.sum("_downstream").over(so_far).alias("awaiting_downstream"), "opened", "cleared")


def mismatch_by_branch(cmp: Comparison) -> DataFrame:
    """Unreconciled keys per printed branch code and direction."""
    ds = cmp.downstream_rows().where(F.col("Status_Compare") == Status.DOWNSTREAM_ONLY).select(
        "Branch_Code", F.lit(1).alias("d"), F.lit(0).alias("g"))
    gl = cmp.gl_rows().select("Branch_Code", F.lit(0).alias("d"), F.lit(1).alias("g"))
    return ds.unionByName(gl).groupBy("Branch_Code").agg(
        F.sum("d").cast("long").alias("downstream_only"), F.sum("g").cast("long").alias("gl_only"))


def unmatched_aging(cmp: Comparison, params: ReconParams) -> DataFrame:
    """Downstream-only keys with their survivor's request time and age in days at period end."""
    rows = cmp.downstream_rows().where(F.col("Status_Compare") == Status.DOWNSTREAM_ONLY)
    return rows.select(
        F.col("Nomor_Referensi").alias("key"),
        F.col("_at").alias("request_datetime"),
        F.datediff(F.lit(params.end.date()), F.to_date("_at")).cast("int").alias("age_days"),
    )


def forward_reference_crosscheck(cmp: Comparison) -> DataFrame:
    """Matched keys whose forward references (stripped, NA spellings null) differ."""
    k = cmp.keys.where(F.col("g").isNotNull() & F.col("d").isNotNull()).select(
        "key",
        strip_whitespace(null_tokens(F.col("d.fwd"))).alias("downstream_fwd"),
        strip_whitespace(null_tokens(F.col("g.fwd"))).alias("gl_fwd"),
    )
    return k.where(~F.col("downstream_fwd").eqNullSafe(F.col("gl_fwd")))


def matched_amount_differences(cmp: Comparison) -> DataFrame:
    """Matched keys whose downstream survivor amount differs from the GL survivor's amount."""
    gl_amount = (F.coalesce(F.col("g.debit"), F.lit(0)) + F.coalesce(F.col("g.credit"), F.lit(0))).cast("decimal(19,2)")
    k = cmp.keys.where(F.col("g").isNotNull() & F.col("d").isNotNull()).select(
        "key", F.col("d.amount").alias("downstream_amount"), gl_amount.alias("gl_amount"))
    k = k.withColumn("difference", (F.col("downstream_amount") - F.col("gl_amount")).cast("decimal(20,2)"))
    return k.where(F.col("downstream_amount").isNull() | (F.col("downstream_amount") != F.col("gl_amount")))


def _swap_signatures(df: DataFrame, key: str) -> DataFrame:
    """One fixed-size row per adjacent position of each key: what a swap there keeps and moves.

    Two keys of one length are one adjacent swap apart exactly when, at some
    position i, their text before i and after i+1 is equal and the characters
    at i, i+1 are the same pair in opposite order.  The row carries the length,
    i, hashes of the text before and after, and the unordered pair; equal
    signatures are candidates, checked exactly afterwards.
    """
    n = F.char_length(key)
    c = F.col(key)
    sig = F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.struct(
            i.alias("pos"),
            F.xxhash64(F.substring(c, F.lit(1), i - 1)).alias("before"),
            F.xxhash64(F.substring(c, i + 2, n)).alias("after"),
            F.least(F.substring(c, i, F.lit(1)), F.substring(c, i + 1, F.lit(1))).alias("lo"),
            F.greatest(F.substring(c, i, F.lit(1)), F.substring(c, i + 1, F.lit(1))).alias("hi"),
        ),
    )
    rows = df.where(n >= 2).select(key, n.alias("len"), F.explode(sig).alias("s"))
    return rows.select(key, "len", "s.*").where(F.col("lo") != F.col("hi"))


def near_miss_references(cmp: Comparison) -> DataFrame:
    """Pairs of downstream-only and GL-only keys equal up to case/white space, or one adjacent swap.

    Both tests are equi-joins: on the folded form, and on per-position swap
    signatures (see _swap_signatures), so no pair of keys is enumerated and
    each key contributes rows proportional to its length, not its square.
    """
    d = cmp.keys.where(F.col("d").isNotNull() & F.col("g").isNull() & F.col("key").isNotNull()).select(F.col("key").alias("downstream_key"))
    g = cmp.keys.where(F.col("g").isNotNull() & F.col("d").isNull() & F.col("key").isNotNull()).select(F.col("key").alias("gl_key"))
    folded = d.withColumn("_f", fold_key("downstream_key")).join(
        g.withColumn("_f", fold_key("gl_key")), "_f").select("downstream_key", "gl_key", F.lit("case_or_space").alias("kind"))
    sig_cols = ["len", "pos", "before", "after", "lo", "hi"]
    candidates = _swap_signatures(d, "downstream_key").join(_swap_signatures(g, "gl_key"), sig_cols)
    i = F.col("pos")
    swapped_key = F.concat(
        F.substring("downstream_key", F.lit(1), i - 1),
        F.substring("downstream_key", i + 1, F.lit(1)),
        F.substring("downstream_key", i, F.lit(1)),
        F.substring("downstream_key", i + 2, F.col("len")),
    )
    swapped = candidates.where(swapped_key == F.col("gl_key")).select("downstream_key", "gl_key").distinct()
    swapped = swapped.join(folded.select("downstream_key", "gl_key"), ["downstream_key", "gl_key"], "left_anti")
    return folded.unionByName(swapped.withColumn("kind", F.lit("adjacent_swap")))


def period_boundary_breaks(src: Sources, cmp: Comparison, params: ReconParams, days_after: int = 7, days_before: int = 7) -> DataFrame:
    """Mismatched keys whose counterpart lies just outside the other side's period.

    Downstream-only keys are looked up in GL lines of [end, end + days_after);
    GL-only keys in downstream rows of [start - days_before, start).
    """
    after = params.with_period(params.end, params.end + dt.timedelta(days=days_after))
    gl_after = extract.gl_extract(src, after).select(comparison_key("REFERENCE_NO").alias("key"), "JOURNALDATE")
    gl_after = gl_after.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("JOURNALDATE").alias("other_time"))
    before = params.with_period(params.start - dt.timedelta(days=days_before), params.start)
    before = ReconParams(**{**before.__dict__, "downstream_end_inclusive": False})
    ds_before = extract.downstream_extract(src, before).select(comparison_key("nomor_referensi").alias("key"), "request_datetime")
    ds_before = ds_before.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("request_datetime").alias("other_time"))
    d_only = cmp.downstream_rows().where(
        (F.col("Status_Compare") == Status.DOWNSTREAM_ONLY) & F.col("Nomor_Referensi").isNotNull()
    ).select(F.col("Nomor_Referensi").alias("key"), "Status_Compare")
    g_only = cmp.gl_rows().where(F.col("Nomor_Referensi").isNotNull()).select(F.col("Nomor_Referensi").alias("key"), "Status_Compare")
    return d_only.join(gl_after, "key").unionByName(g_only.join(ds_before, "key"))


# ---- extract-level checks ----------------------------------------------------------

def duplicate_reference_report(gl: DataFrame, ds: DataFrame) -> DataFrame:
    """Keys on two or more extract rows of a side, with their row and id counts."""
    g = gl.select(F.lit("gl").alias("side"), comparison_key("REFERENCE_NO").alias("key"), F.col("JOURNAL_NO").cast("string").alias("id"))
    d = ds.select(F.lit("downstream").alias("side"), comparison_key("nomor_referensi").alias("key"), F.col("event_id").alias("id"))
    both = g.unionByName(d)
    counted = both.groupBy("side", "key").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"))
    return counted.where(F.col("rows") >= 2)


def null_key_rows(gl: DataFrame, ds: DataFrame) -> DataFrame:
    """Extract rows whose reference is null or an NA spelling (the empty string included)."""
    g = gl.where(null_tokens("REFERENCE_NO").isNull()).select(
        F.lit("gl").alias("side"), F.col("JOURNAL_NO").cast("string").alias("id"), F.col("JOURNALDATE").alias("at"))
    d = ds.where(null_tokens("nomor_referensi").isNull()).select(
        F.lit("downstream").alias("side"), F.col("event_id").alias("id"), F.col("request_datetime").alias("at"))
    return g.unionByName(d)


def retried_requests(ds: DataFrame) -> DataFrame:
    """Non-null keys requested by two or more distinct events, with first and last request time."""
    k = ds.select(comparison_key("nomor_referensi").alias("key"), "event_id", "request_datetime").where(F.col("key").isNotNull())
    agg = k.groupBy("key").agg(
        F.count_distinct("event_id").alias("events"),
        F.min("request_datetime").alias("first_request"),
        F.max("request_datetime").alias("last_request"),
    )
    return agg.where(F.col("events") >= 2)


def daily_amount_totals(gl: DataFrame, ds: DataFrame) -> DataFrame:
    """Per day, downstream and GL debit and credit totals side by side (nulls add 0)."""
    zero = F.lit(0).cast("decimal(18,2)")

    def z(c):
        return F.coalesce(F.col(c), zero)

    d = ds.select(F.to_date("request_datetime").alias("day"), z("amount_debit").alias("ds_debit"), z("amount_credit").alias("ds_credit"),
                  zero.alias("gl_debit"), zero.alias("gl_credit"))
    g = gl.select(F.to_date("JOURNALDATE").alias("day"), zero.alias("ds_debit"), zero.alias("ds_credit"),
                  z("AMOUNT_DEBIT").alias("gl_debit"), z("AMOUNT_CREDIT").alias("gl_credit"))
    cols = ("ds_debit", "ds_credit", "gl_debit", "gl_credit")
    return d.unionByName(g).groupBy("day").agg(*[F.sum(c).cast("decimal(28,2)").alias(c) for c in cols])


# ---- source-table checks -------------------------------------------------------------

def history_with_validity(src: Sources) -> DataFrame:
    h = union_event_histories(src.event_history_external, src.event_history_externals)
    return h.withColumn("_req", parse_fields("request_data"))


def request_json_quarantine(src: Sources) -> DataFrame:
    """Every stored history row whose payload is not exactly one JSON object; the extracts leave these out."""
    h = history_with_validity(src)
    return h.where(~F.col("_req.valid")).select("history", "event_id", "request_datetime", "request_data")


def orphan_postings(src: Sources) -> DataFrame:
    """Postings whose event_id text equals no history event id written in digits."""
    h = union_event_histories(src.event_history_external, src.event_history_externals)
    ids = h.select(F.col("event_id").cast("string").alias("_id")).distinct()
    p = src.gl_posting
    return p.join(ids, p["event_id"] == ids["_id"], "left_anti").select("event_id", "account_id", "amount", "jenis_mutasi")


def orphan_journal_lines(src: Sources) -> DataFrame:
    """Journal lines whose fl_journal matches no journal header."""
    heads = src.journal.select(F.col("journal_no"))
    li = src.journalitem
    return li.join(heads, li["fl_journal"] == heads["journal_no"], "left_anti")


def unbalanced_journals(src: Sources) -> DataFrame:
    """Journals whose line debits and credits (nulls as 0, every stored line) differ."""
    zero = F.lit(0).cast("decimal(18,2)")
    totals = src.journalitem.groupBy("fl_journal").agg(
        F.sum(F.coalesce("amount_debit", zero)).cast("decimal(28,2)").alias("total_debit"),
        F.sum(F.coalesce("amount_credit", zero)).cast("decimal(28,2)").alias("total_credit"),
    )
    j = src.journal.select("journal_no", "journal_date")
    out = j.join(totals, j["journal_no"] == totals["fl_journal"], "inner")
    return out.where(F.col("total_debit") != F.col("total_credit")).select("journal_no", "journal_date", "total_debit", "total_credit")


def cross_history_duplicates(src: Sources) -> DataFrame:
    """Events stored in both history tables, with row counts and whether all payloads agree."""
    h = union_event_histories(src.event_history_external, src.event_history_externals)
    agg = h.groupBy("event_id").agg(
        F.count_if(F.col("history") == "external").alias("rows_external"),
        F.count_if(F.col("history") == "externals").alias("rows_externals"),
        (F.min("request_data") == F.max("request_data")).alias("same_request"),
    )
    return agg.where((F.col("rows_external") > 0) & (F.col("rows_externals") > 0))


def posting_direction_anomalies(src: Sources) -> DataFrame:
    """Postings per direction code other than exactly 'D' or 'C' (null included), with amounts."""
    p = src.gl_posting.where(~F.coalesce(F.col("jenis_mutasi").isin("D", "C"), F.lit(False)))
    return p.groupBy("jenis_mutasi").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(28,2)").alias("amount"))


# ---- multi-scope reconciliations --------------------------------------------------------

def monthly_comparison(src: Sources, params: ReconParams, months: list[dt.datetime]) -> Comparison:
    gl, ds = monthly_extracts(src, params, months)
    return compare(gl, ds, by=("month",))


def monthly_reconciliation(src: Sources, params: ReconParams, months: list[dt.datetime]) -> DataFrame:
    """Keys per month and status, each month reconciled on its own period; zeros included."""
    cmp = monthly_comparison(src, params, months)
    rows = cmp.downstream_rows().select("month", "Status_Compare").unionByName(cmp.gl_rows().select("month", "Status_Compare"))
    counts = rows.groupBy("month", "Status_Compare").agg(F.count(F.lit(1)).alias("keys"))
    grid = counts.sparkSession.createDataFrame(
        [(m, s) for m in _month_labels(months) for s in Status.ALL], "month string, Status_Compare string")
    return grid.join(counts, ["month", "Status_Compare"], "left").select(
        "month", "Status_Compare", F.coalesce("keys", F.lit(0)).cast("long").alias("keys"))


def empty_extract_guard(src: Sources, params: ReconParams, months: list[dt.datetime]) -> DataFrame:
    """Per month: downstream extract rows, and whether the batch compares (rows > 0)."""
    _, ds = monthly_extracts(src, params, months)
    counts = ds.groupBy("month").agg(F.count(F.lit(1)).alias("downstream_rows"))
    grid = _months_frame(ds.sparkSession, _month_labels(months))
    out = grid.join(counts, "month", "left").select("month", F.coalesce("downstream_rows", F.lit(0)).cast("long").alias("downstream_rows"))
    return out.withColumn("compared", F.col("downstream_rows") > 0)


def reconcile_all_products(src: Sources, params: ReconParams) -> DataFrame:
    """Per stored product code: distinct downstream keys and how many are matched in the GL."""
    every = ReconParams(**{**params.__dict__, "products": None})
    scoped = extract.downstream_scope(src, every)
    ds = extract.shape_downstream(scoped, keep=("product_id",))
    gl_keys = extract.gl_extract(src, params).select(comparison_key("REFERENCE_NO").alias("key"))
    ds_keys = ds.select("product_id", comparison_key("nomor_referensi").alias("key")).distinct()
    flagged = key_presence(ds_keys, gl_keys, "key", "matched")
    counts = flagged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("downstream_keys"), F.count_if("matched").alias("matched"))
    products = src.account_created.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return products.join(counts, "product_id", "left").select(
        "product_id",
        F.coalesce("downstream_keys", F.lit(0)).cast("long").alias("downstream_keys"),
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
    )


def late_postings(src: Sources, cmp: Comparison, params: ReconParams) -> DataFrame:
    """Settlement lines whose value date is in the period but which were posted after it.

    Such a line is missing from the period's GL extract, so its reference shows
    up downstream-only; ``explains_break`` marks the ones that do.
    """
    lines = extract.journal_projection(extract.journal_lines(src.journal, src.journalitem.where(
        F.col("fl_account") == F.lit(params.account))))
    start = ntz_literal(params.start)
    end = ntz_literal(params.end)
    late = lines.where((F.col("TRANSACTION_DATE") >= start) & (F.col("TRANSACTION_DATE") < end) & (F.col("JOURNALDATE") >= end))
    late = late.select(
        "JOURNAL_NO", comparison_key("REFERENCE_NO").alias("key"), "TRANSACTION_DATE", "JOURNALDATE",
        F.datediff(F.to_date("JOURNALDATE"), F.to_date("TRANSACTION_DATE")).alias("days_late"),
    )
    ds_only = cmp.keys.where(F.col("d").isNotNull() & F.col("g").isNull()).select(
        F.col("key").alias("_k"), F.lit(True).alias("_hit"))
    joined = late.join(ds_only, late["key"].eqNullSafe(ds_only["_k"]), "left")
    return joined.select("JOURNAL_NO", "key", "TRANSACTION_DATE", "JOURNALDATE", "days_late",
                         F.coalesce("_hit", F.lit(False)).alias("explains_break"))


def double_posted_lines(src: Sources) -> DataFrame:
    """Journal lines stored more than once with every column equal, and how many copies."""
    cols = ["fl_journal", "fl_account", "amount_debit", "amount_credit", "description"]
    counted = src.journalitem.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def break_exposure(cmp: Comparison) -> DataFrame:
    """Money at stake in unreconciled references, per day of the survivor and direction.

    A downstream-only key counts its survivor's amount, a GL-only key its
    survivor line's debit plus credit; null amounts add 0.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    ds = cmp.keys.where(F.col("d").isNotNull() & F.col("g").isNull()).select(
        F.to_date("d.at").alias("day"), F.lit(Status.DOWNSTREAM_ONLY).alias("Status_Compare"),
        F.coalesce(F.col("d.amount"), zero).alias("_amount"))
    gl = cmp.keys.where(F.col("g").isNotNull() & F.col("d").isNull()).select(
        F.to_date("g.at").alias("day"), F.lit(Status.GL_ONLY).alias("Status_Compare"),
        (F.coalesce(F.col("g.debit"), zero) + F.coalesce(F.col("g.credit"), zero)).alias("_amount"))
    return ds.unionByName(gl).groupBy("day", "Status_Compare").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("_amount").cast("decimal(28,2)").alias("amount"))


def settlement_accounts(src: Sources) -> DataFrame:
    """Ledger accounts on which each product's references are posted, most shared references first.

    References of all dates are compared as sets: each key is reduced to one row per product and per
    account before they meet.
    """
    requests = extract.downstream_scope(src, ReconParams(products=None).at_any_time()).where("_req.valid")
    of_products = requests.select("product_id", comparison_key(F.col("_req.nomor_referensi")).alias("key")).where("key != ''").distinct()
    of_accounts = extract.journal_lines(src.journal, src.journalitem).select("fl_account", comparison_key("reference_no").alias("key")).where("key != ''").distinct()
    shared = of_products.join(of_accounts, "key").groupBy("product_id", "fl_account").agg(F.count(F.lit(1)).alias("shared_keys"))
    sizes = of_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_keys"))
    products = src.account_created.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    best_first = Window.partitionBy("product_id").orderBy(F.desc("shared_keys"), "fl_account")
    return products.join(sizes, "product_id", "left").join(shared, "product_id", "left").select(
        "product_id", "fl_account", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("shared_keys", "product_keys")],
    ).withColumn("rank", F.row_number().over(best_first))
