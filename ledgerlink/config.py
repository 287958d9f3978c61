"""Run parameters, status texts and column names shared by every pipeline."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


def _as_datetime(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if len(text) <= 10:
        year, month, day = (int(p) for p in text.split("-"))
        return dt.datetime(year, month, day)
    return dt.datetime.fromisoformat(text)


@dataclass(frozen=True)
class ReconParams:
    """Scope of one reconciliation run.

    The GL period is half open (``start <= journal_date < end``); the downstream
    period includes both ends (``start <= request_datetime <= end``), as the
    source systems define them.  A period without ``start`` or ``end`` is open on that side.
    ``products`` are matched exactly as stored; None means every product.
    """

    start: dt.datetime | None = dt.datetime(2024, 8, 1)
    end: dt.datetime | None = dt.datetime(2024, 9, 1)
    account: str = "2110399"
    products: tuple[str, ...] | None = ("saver_wadiah_ib", "hajj_plan")
    batch_id: str = "batch-0001"
    gl_end_inclusive: bool = False
    downstream_end_inclusive: bool = True

    def __post_init__(self):
        object.__setattr__(self, "start", _as_datetime(self.start))
        object.__setattr__(self, "end", _as_datetime(self.end))
        if self.products is not None:
            object.__setattr__(self, "products", tuple(self.products))

    def as_text(self) -> dict[str, str]:
        """Every parameter as text, in the form that is stored with a batch."""
        return {k: str(v) for k, v in sorted(self.__dict__.items())}

    def with_period(self, start, end) -> "ReconParams":
        return replace(self, start=_as_datetime(start), end=_as_datetime(end))

    def at_any_time(self) -> "ReconParams":
        return replace(self, start=None, end=None)

    def with_products(self, products) -> "ReconParams":
        return replace(self, products=tuple(products))


class Status:
    """Texts of the comparison status, as printed in the reports."""

    MATCHED = "Cocok"
    DOWNSTREAM_ONLY = "Tidak Cocok, Ada di Downstream namun tidak ada di GL"
    GL_ONLY = "Tidak Cocok, Ada di GL namun tidak ada di Downstream"
    ALL = (MATCHED, DOWNSTREAM_ONLY, GL_ONLY)


# Placeholder row of the notification table when nothing is unreconciled.
NO_MISMATCH_HTML = '<tr><td colspan="2">Tidak ada data yang tidak cocok</td></tr>'

# Column names of the GL extract, in order.
GL_COLUMNS = (
    "JOURNALDATE", "TRANSACTION_DATE", "USERID_CREATE", "JOURNAL_NO", "BRANCH_CODE",
    "REFERENCE_NO", "REFERENCE_NO_FWD", "NOMORSERI", "JURNALDESCRIPTION",
    "AMOUNT_DEBIT", "AMOUNT_CREDIT", "DESCRIPTION",
)

# Column names of the downstream extract, in order (the last two copy the references).
DOWNSTREAM_COLUMNS = (
    "request_datetime", "response_datetime", "event_id", "account_id", "branch_code",
    "amount", "jenis_mutasi", "nomor_referensi", "nomor_referensi_fwd", "keterangan",
    "amount_debit", "amount_credit", "REFERENCE_NO", "REFERENCE_NO_FWD",
)

# Report columns, in order.  Inside Spark the status column is Status_Compare;
# the CSV files head it "Status Compare".
REPORT_COLUMNS = (
    "No", "Nomor_Referensi", "Nomor_Referensi_FWD", "Branch_Code", "Deskripsi", "Status_Compare",
)
REPORT_STATUS_HEADER = "Status Compare"

# Defaults a report shows when an optional column is absent from an extract.
ABSENT_FWD_DEFAULT = ""
ABSENT_BRANCH_DEFAULT = "000"
ABSENT_DESCRIPTION_DEFAULT = "-"

HISTORY_TABLES = {"external": "event_history_external", "externals": "event_history_externals"}
