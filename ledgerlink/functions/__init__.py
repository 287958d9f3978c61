"""Column expressions used by the reconciliation pipelines; all run inside Spark's JVM."""

from ledgerlink.functions.amounts import credit_amount, debit_amount, parse_locale_amount
from ledgerlink.functions.dates import as_timestamp_ntz, epoch_micros, format_report_date, parse_iso_date
from ledgerlink.functions.json import REFERENCE_FIELDS, is_json_object, parse_fields
from ledgerlink.functions.text import (
    NA_SPELLINGS,
    WHITESPACE,
    comparison_key,
    fold_key,
    html_escape,
    html_row,
    normalize_key,
    null_tokens,
    pad_branch_code,
    strip_whitespace,
)

__all__ = [
    "NA_SPELLINGS", "REFERENCE_FIELDS", "WHITESPACE", "as_timestamp_ntz", "comparison_key",
    "credit_amount", "debit_amount", "epoch_micros", "fold_key", "format_report_date", "html_escape",
    "html_row", "is_json_object", "normalize_key", "null_tokens", "pad_branch_code", "parse_fields",
    "parse_iso_date", "parse_locale_amount", "strip_whitespace",
]
