"""Date parsing and formatting for periods and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_report_date(c) -> Column:
    """A date or timestamp as 'dd-MM-yyyy'; the time of day is ignored."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def parse_iso_date(c) -> Column:
    """'YYYY-MM-DD' text (one-digit month or day allowed) to a date."""
    return F.to_date(_col(c), "yyyy-M-d")


def as_timestamp_ntz(c) -> Column:
    """A timestamp without time zone from a timestamp, date or ISO text column."""
    return _col(c).try_cast("timestamp_ntz")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime, built from its text so no time zone is involved."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, with no time zone involved."""
    c = _col(c)
    minutes = (F.unix_date(F.to_date(c)).cast("long") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
