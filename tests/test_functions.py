"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import json
import sys
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlink.functions import (
    NA_SPELLINGS,
    WHITESPACE,
    comparison_key,
    credit_amount,
    debit_amount,
    format_report_date,
    html_row,
    normalize_key,
    null_tokens,
    pad_branch_code,
    parse_fields,
    parse_locale_amount,
)
from ledgerlink.operators.filters import period_closed, period_half_open


def _one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_whitespace_set_is_python_isspace():
    assert WHITESPACE == "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def test_normalize_key_strips_unicode_space_only_at_ends(spark):
    values = ["\ta\n", " a ", "  ", "\xa0R1　", "\x1fr 3\x1c", "007", None, "a b"]
    got = _one_col(spark, values, normalize_key)
    assert got == ["a", "a", "", "R1", "r 3", "007", None, "a b"]
    assert got == [None if v is None else v.strip() for v in values]


def test_normalize_key_is_idempotent(spark):
    values = [" x ", " y", "z\t"]
    once = _one_col(spark, values, normalize_key)
    assert _one_col(spark, once, normalize_key) == once


def test_null_tokens_whole_value_only(spark):
    values = list(NA_SPELLINGS) + [" NA ", "Null", "none", "x"]
    got = _one_col(spark, values, null_tokens)
    assert got[: len(NA_SPELLINGS)] == [None] * len(NA_SPELLINGS)
    assert got[len(NA_SPELLINGS):] == [" NA ", "Null", "none", "x"]


def test_comparison_key_nulls_then_strips(spark):
    assert _one_col(spark, ["NA", " NA ", "", "  "], comparison_key) == [None, "NA", None, ""]


def test_pad_branch_code(spark):
    values = ["7", "", "1234", "-5", "+", "ab", "012", None, "12", "-123"]
    assert _one_col(spark, values, pad_branch_code) == ["007", "000", "1234", "-05", "+00", "0ab", "012", None, "012", "-123"]


def test_parse_locale_amount(spark):
    values = ["1.234,56", " 12,5 ", "-1.000", "1234.56", "abc", "1,2,3", None, "", "nan", "inf", "1_000",
              "1.234.567,89", "1" * 37, "0,005", "86298.00"]
    got = _one_col(spark, values, parse_locale_amount)
    expected = ["1234.56", "12.50", "-1000.00", "123456.00", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00",
                "1234567.89", "0.00", "0.01", "8629800.00"]
    assert [str(v) for v in got] == expected


def test_debit_credit_split(spark):
    df = spark.createDataFrame([("D", Decimal("5.00")), ("C", Decimal("5.00")), ("d", Decimal("5.00")),
                                (None, Decimal("5.00")), (" C", Decimal("5.00")), ("D", None)],
                               "jm string, amount decimal(18,2)")
    got = [(r[0], r[1]) for r in df.select(debit_amount("amount", "jm"), credit_amount("amount", "jm")).collect()]
    five = Decimal("5.00")
    assert got == [(five, None), (None, five), (None, None), (None, None), (None, None), (None, None)]


def test_format_report_date(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 8, 1, 13, 5),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(format_report_date("t")).collect()] == ["01-08-2024", None]


def test_html_row_escapes_in_order(spark):
    df = spark.createDataFrame([("<b>&", "x'y\""), (None, "é 😀")], "k string, s string")
    got = [r[0] for r in df.select(html_row(F.col("k"), F.col("s"))).collect()]
    assert got == ["<tr><td>&lt;b&gt;&amp;</td><td>x&#x27;y&quot;</td></tr>", "<tr><td></td><td>é 😀</td></tr>"]


@pytest.mark.parametrize(
    "payload, expected",
    [
        ('{"nomor_referensi":"R1","nomor_referensi_fwd":"F1","keterangan":"a"}', ("R1", "F1", "a", True)),
        ('{"nomor_referensi":null}', (None, None, None, True)),
        ("{}", (None, None, None, True)),
        ('{"nomor_referensi":"a","nomor_referensi":"b"}', ("b", None, None, True)),
        ('{"nomor_referensi":1.50}', ("1.50", None, None, True)),
        ('{"nomor_referensi":"1.50","keterangan":"x"}', ("1.50", None, "x", True)),
        ('{"keterangan":"t\\u00e9\\n\\"q\\""}', (None, None, 'té\n"q"', True)),
        ('{"nomor_referensi":" R1 "}', (" R1 ", None, None, True)),
        ('{"nomor_referensi":"R1"', (None, None, None, False)),
        ("[1,2]", (None, None, None, False)),
        ('"s"', (None, None, None, False)),
        ("{'nomor_referensi':'R1'}", (None, None, None, False)),
        ('{"nomor_referensi":"R1"} x', (None, None, None, False)),
        ('{"nomor_referensi":NaN}', (None, None, None, False)),
        ('{"nomor_referensi":"R1"}{"keterangan":"x"}', (None, None, None, False)),
        ('{"nomor_referensi":"R1"},{"keterangan":"x"}', (None, None, None, False)),
        ('{"nomor_referensi":"R1"}]', (None, None, None, False)),
        (' {"keterangan":"}{"} \n', (None, None, "}{", True)),
        ("", (None, None, None, False)),
    ],
)
def test_request_fields(spark, payload, expected):
    # Made-up request payloads, some deliberately broken.
    df = spark.createDataFrame([(payload,)], "s string")
    r = df.select(parse_fields("s").alias("f")).select("f.*").first()
    assert tuple(r) == expected


def test_periods_half_open_and_closed(spark):
    end = dt.datetime(2024, 9, 1)
    rows = [(1, end), (2, end + dt.timedelta(microseconds=1)), (3, None), (4, dt.datetime(2024, 8, 1)),
            (5, end - dt.timedelta(microseconds=1))]
    df = spark.createDataFrame(rows, "i int, t timestamp_ntz")
    half = sorted(r[0] for r in period_half_open(df, "t", dt.datetime(2024, 8, 1), end).collect())
    closed = sorted(r[0] for r in period_closed(df, "t", dt.datetime(2024, 8, 1), end).collect())
    assert half == [4, 5]
    assert closed == [1, 4, 5]


def test_parse_iso_date_then_format(spark):
    from ledgerlink.functions.dates import parse_iso_date

    df = spark.createDataFrame([("2024-08-01",), ("2024-8-1",)], "s string")
    assert [r[0] for r in df.select(format_report_date(parse_iso_date("s"))).collect()] == ["01-08-2024", "01-08-2024"]
    bad = spark.createDataFrame([("2024-02-30",)], "s string")
    with pytest.raises(Exception):
        bad.select(parse_iso_date("s")).collect()


NESTED = [
    '{"nomor_referensi":"123","x":{"nomor_referensi":9}}',
    '{"x":{"nomor_referensi":9},"nomor_referensi":"123"}',
    '{"x":[{"nomor_referensi":9.0},"} \\" {"],"nomor_referensi":1.50,"y":{"z":{"nomor_referensi":7}}}',
    '{"nomor_referensi":1.50,"x":{"nomor_referensi":"a"}}',
    '{"x":{"nomor_referensi":9}}',
]


def test_json_keys_of_nested_objects_are_not_the_request_fields(spark):
    df = spark.createDataFrame([(t,) for t in NESTED], "raw string")
    got = [r[0] for r in df.select(parse_fields("raw")["nomor_referensi"]).collect()]
    expected = [json.loads(t, parse_float=str).get("nomor_referensi") for t in NESTED]
    assert got == expected == ["123", "123", "1.50", "1.50", None]
