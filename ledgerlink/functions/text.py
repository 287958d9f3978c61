"""Text column expressions: null spellings, key normalisation, branch padding, HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII white space, the
# information separators U+001C-U+001F, NEL, no-break space, ogham space mark,
# U+2000-U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.  Keys lose these at both ends.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spellings a spreadsheet-style CSV reader takes for a missing value.  A value
# equal to one of them, as a whole and before any trimming, is treated as null.
NA_SPELLINGS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c) -> Column:
    """Null when the whole value is one of NA_SPELLINGS; otherwise the value unchanged."""
    c = _col(c)
    return F.when(~c.isin(*NA_SPELLINGS), c)


def strip_whitespace(c) -> Column:
    """Remove Unicode white space (and U+001C-U+001F) from both ends of a string."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_key(c) -> Column:
    """Reference key for comparison: surrounding white space stripped.

    Case, inner text and leading zeros are kept, a null stays null, and a value
    made only of white space becomes the empty string, a key distinct from null.
    """
    return strip_whitespace(c)


def comparison_key(c) -> Column:
    """Key of a raw extract value: NA spellings become null, then normalize_key."""
    return normalize_key(null_tokens(c))


def pad_branch_code(c, width: int = 3) -> Column:
    """Left-pad with '0' to ``width`` characters, after a leading sign; never cut."""
    c = _col(c)
    signed = c.startswith("+") | c.startswith("-")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.char_length(c) >= width, c)
        .when(signed, F.concat(F.substring(c, 1, 1), F.lpad(F.substring(c, 2, width), width - 1, "0")))
        .otherwise(F.lpad(c, width, "0"))
    )


def html_escape(c) -> Column:
    """Escape &, <, >, " and ' for HTML text, ampersand first; other characters pass."""
    c = _col(c)
    for search, repl in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(search), F.lit(repl))
    return c


def html_row(*cells) -> Column:
    """'<tr><td>..</td>..</tr>' of escaped cells; a null cell renders empty."""
    parts = [F.lit("<tr>")]
    for cell in cells:
        parts += [F.lit("<td>"), F.coalesce(html_escape(cell), F.lit("")), F.lit("</td>")]
    parts.append(F.lit("</tr>"))
    return F.concat(*parts)


def fold_key(c) -> Column:
    """Upper-cased key with every white space character removed, for near-miss matching."""
    return F.upper(F.translate(_col(c), WHITESPACE, ""))
