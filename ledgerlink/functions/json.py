"""Reading top-level fields of a request's JSON object as text.

Values follow the source database's ``jsonb ->> key`` rule: a string gives its
decoded text, a number its literal as written, an absent key or JSON null gives
null, and a repeated key its last value.  A payload that is not exactly one JSON
object is flagged invalid instead of failing the job.

``from_json`` does the parsing on the JVM; a bracket-wrapped length check
rejects anything after the first object.  It rewrites number literals
(``1.50`` reads back as ``1.5``), so for values that start like a number the
literal is taken from the raw text: the last top-level ``"key": <number>`` in
the payload.  Nested objects and arrays are cut out of the text before that.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlink.functions.amounts import parse_locale_amount

REFERENCE_FIELDS = ("nomor_referensi", "nomor_referensi_fwd", "keterangan")
_CORRUPT = "_corrupt_record"

_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def _schema(keys) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType()) for k in keys] + [T.StructField(_CORRUPT, T.StringType())])


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_DEEPEST = 12


def _container(depth: int) -> str:
    """Pattern of an object or array with at most ``depth`` levels of others inside."""
    inner = f"|{_container(depth - 1)}" if depth else ""
    return rf'[{{\[](?:[^{{}}\[\]"]++|{_STRING}{inner})*+[}}\]]'


def _top_level(raw: Column) -> Column:
    """The object's text without nested objects and arrays."""
    cut = F.regexp_replace(F.regexp_replace(raw, r"^[ \t\n\r]*\{", ""), rf"({_STRING})|{_container(_DEEPEST)}", "$1")
    return F.when(raw.rlike(r"(?s)\{.*[{\[]"), cut).otherwise(raw)


def _number_literal(raw: Column, key: str) -> Column:
    """Last top-level value token of ``key``: a number literal, or '"' for a string."""
    pattern = r'(?<!\\)"' + re.escape(key) + r'"[ \t\n\r]*:[ \t\n\r]*(-?[0-9][0-9eE.+\-]*|")'
    return F.try_element_at(F.regexp_extract_all(_top_level(raw), F.lit(pattern), 1), F.lit(-1))


def parse_fields(raw, keys=REFERENCE_FIELDS) -> Column:
    """Struct of the given keys as text plus ``valid`` (exactly one JSON object).

    Invalid payloads give null fields and ``valid = false``; nothing throws.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    parsed = F.from_json(raw, _schema(keys), _STRICT_JSON)
    # from_json reads the first value and ignores what follows it, so the text
    # wrapped in brackets must also be a one-element array: that rejects a
    # second object or any other trailing value.
    one_value = F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1
    valid = (
        parsed.isNotNull()
        & parsed[_CORRUPT].isNull()
        & raw.rlike(r"^[ \t\n\r]*\{")
        & raw.rlike(r"\}[ \t\n\r]*$")
        & one_value
    )
    fields = []
    for k in keys:
        text = parsed[k]
        literal = F.when(text.rlike(r"^-?[0-9]"), _number_literal(raw, k))
        exact = F.when(literal != '"', literal).otherwise(text)
        fields.append(F.when(valid, exact).alias(k))
    return F.struct(*fields, F.coalesce(valid, F.lit(False)).alias("valid"))


def parse_amount(raw, key: str) -> Column:
    """Struct of a field's ``amount``, whether it is ``present`` (not absent or null), and ``valid``.

    JSON text is read as ``parse_locale_amount`` does; a JSON number is its own value, rounded half
    up to two places; anything else is 0.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    fields = parse_fields(raw, (key,))
    text = fields[key]
    number = F.when(text.rlike(r"^-?[0-9]"), _number_literal(raw, key))
    exact = F.coalesce(number.try_cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    amount = F.when(number != '"', exact).otherwise(parse_locale_amount(text))
    return F.struct(amount.alias("amount"), text.isNotNull().alias("present"), fields["valid"].alias("valid"))


def is_json_object(raw) -> Column:
    """True when the text is exactly one complete JSON object."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return parse_fields(raw, ())["valid"]
