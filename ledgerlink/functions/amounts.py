"""Money columns: direction split and locale-formatted amount parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlink.functions.text import strip_whitespace


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def debit_amount(amount, direction) -> Column:
    """The amount when the direction is exactly 'D', else null."""
    return F.when(_col(direction) == "D", _col(amount))


def credit_amount(amount, direction) -> Column:
    """The amount when the direction is exactly 'C', else null."""
    return F.when(_col(direction) == "C", _col(amount))


def parse_locale_amount(c, scale: int = 2) -> Column:
    """Parse '1.234.567,89'-style text into decimal(38, scale); bad input gives 0.

    Every '.' is a thousands separator and is deleted, ',' is the decimal mark.
    The rest must be a plain signed decimal number; null, empty, letters,
    'nan', 'inf', '1_000', two decimal marks, or more than 38 - scale integer
    digits give 0.  Rounding is half up.
    """
    text = strip_whitespace(F.translate(F.translate(_col(c), ".", ""), ",", "."))
    readable = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    value = F.when(readable, text.try_cast(f"decimal(38,{scale})"))
    return F.coalesce(value, F.lit(0).cast(f"decimal(38,{scale})"))
