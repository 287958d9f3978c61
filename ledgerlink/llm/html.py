"""Main text of web pages, by wrappers inferred from the pages of a host.

The pages of a host are told apart by template: the element that holds most of their text.  Pages of one
template give a *wrapper*, a union-free regular expression over a page's block tags and ``#`` for any
text: what follows itself becomes a repeated group ``(...)+``, and where two pages differ, what only
one has becomes optional, ``[...]``.  Each part of a wrapper knows the texts that all pages have
there.  Every page is matched against its wrapper; those texts belong to the template, all others are
the page's content.  Where all pages of a template are equal, all text is content.

Markup is a hint.  Where a page has text in ``article`` or ``main``, text elsewhere is not content, and
text in there counts as the template's only if SURE different pages have it: pages of a small host may
well share a paragraph.

Wrappers are inferred page by page in each Arrow batch and then merged, so a host with a third of all
pages costs a row per batch and template.  Slots in menus, headers, footers, sidebars, notices,
adverts, forms, scripts and comments are never content.

Defined cases: null or empty html gives an empty text; pages without a host are one host; rows may
repeat and ids may be null; markup may be broken or unclosed; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.session import shared_dir

BROADCAST_CHARS = 1 << 24
LONGEST_GROUP = 12
SURE = 10  # different pages of a template that outweigh the markup of an article

# Elements whose text is never part of the article.
ASIDE = frozenset("head nav header footer aside form menu dialog button select textarea noscript template iframe object svg canvas".split())
# The same, told by a whole name in the class, id or role attribute; never of an element in WHOLE.
ASIDE_WORDS = frozenset((
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu "
    "modal nav navbar navigation newsletter notice popup promo related respond share sharing sidebar social sponsored subscribe widget").split())
WHOLE = frozenset("html body main article".split())
BLOCKS = frozenset((
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul").split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends open elements of these names, up to the nearest list, table or other container.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article aside blockquote body details dialog div dl fieldset figure footer form header html main menu nav ol section table td th ul".split())

_TOKEN = re.compile(
    r"<!--(?s:.*?)(?:-->|\Z)|<(script|style)\b(?s:.*?)(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)[^>]*(?:>|\Z)", re.IGNORECASE)  # an unclosed tag takes the rest, as in browsers
DEEPEST = 512  # browsers nest no deeper either; elements below that count as their parent's neighbours
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_MARKED = re.compile(r"/(article|main)(/|$)")


def _is_aside(name: str, attributes: str) -> bool:
    if not attributes:
        return name in ASIDE
    return name in ASIDE or name not in WHOLE and any(w in ASIDE_WORDS for value in _NAMED.findall(attributes) for w in value.strip("\"'").lower().split())


def read_page(html: str) -> Iterator[tuple[str, str, str]]:
    """Tokens of a page in order: ("tag", symbol, "") or ("text", path, block of text).

    The path names the open elements; it is empty where text is never content.
    """
    stack: list[tuple[str, str, bool]] = []  # name, path, aside
    pieces: list[str] = []
    where, at, begun = "", 0, False  # whether the block has more than white space yet

    def block():
        nonlocal begun
        begun = False
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        return [("text", where, text)] if text else []

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            pieces.append(html[at:token.start()])
            if not begun:
                where = "" if stack and stack[-1][2] else stack[-1][1] if stack else "/"
                begun = not pieces[-1].isspace()
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        closing = bool(token[2])
        if name in BLOCKS or _is_aside(name, token[4]):
            yield from block()
        elif name == "br":
            pieces.append(" ")
        yield "tag", f"<{token[2]}{name}>", ""
        if closing:
            if any(x[0] == name for x in stack):
                if stack[-1][2]:
                    yield from block()
                while stack.pop()[0] != name:
                    pass
        elif name not in VOID:
            ended = ENDS.get(name, ())
            for i in range(len(stack) - 1, -1, -1) if ended else ():
                if stack[i][0] in ended:
                    del stack[i:]
                    break
                if stack[i][0] in CONTAINERS:
                    break
            above, aside = (stack[-1][1], stack[-1][2]) if stack else ("", False)
            if len(stack) < DEEPEST:
                stack.append((name, f"{above}/{name}", aside or _is_aside(name, token[4])))
    pieces.append(html[at:])
    if len(pieces) == 1:
        where = "" if stack and stack[-1][2] else stack[-1][1] if stack else "/"
    yield from block()


# --- wrappers: a list of (token or repeated group, optional, texts that all pages have there) ---


def fold(tokens: list[str]) -> list[str]:
    """Runs that repeat become one group ``(...)+``."""
    return fold_places(tokens)[0]


def fold_places(tokens: list[str]) -> tuple[list[str], list[int]]:
    """The folded tokens, and the number of the first token in each."""
    out: list[str] = []
    first: list[int] = []
    for i, token in enumerate(tokens):
        out.append(token)
        first.append(i)
        again = token != "#"
        while again:
            again = False
            for k in range(1, min(LONGEST_GROUP, len(out) - 1) + 1):
                before = out[-k - 1]
                if before[-1] == "+" and before == f"({' '.join(out[-k:])})+":
                    del out[-k:], first[-k:]
                elif k > 1 and before == out[-1] and out[-2 * k:-k] == out[-k:]:
                    out[-2 * k:] = [f"({' '.join(out[-k:])})+"]
                    del first[1 - 2 * k:]
                else:
                    continue
                again = True
                break
    return out, first


def merge(one: list, other: list) -> list:
    """The wrapper of all pages that match one of two wrappers; what only one has is optional."""
    if one == other:
        return one
    out = []
    for kind, a, b, c, d in align(one, other):
        if kind == "equal":
            out += [[x[0], x[1] or y[1], *(sorted({*s} & {*t}) for s, t in zip(x[2:], y[2:]))] for x, y in zip(one[a:b], other[c:d])]
        else:  # an optional part is named once, however many pages have it
            out += {x[0]: [x[0], True, *([] for _ in x[2:])] for x in one[a:b] + other[c:d]}.values()
    return out


def align(one: list, other: list) -> list[tuple[str, int, int, int, int]]:
    return SequenceMatcher(None, [x[0] for x in one], [x[0] for x in other], autojunk=False).get_opcodes()


def wrapper_text(wrapper: list) -> str:
    return " ".join(f"[{x}]" if optional else x for x, optional in wrapper)


@lru_cache(1 << 14)
def read_path(path: str) -> tuple[str, bool]:
    """The blocks around the innermost one, and whether the path leads into a marked-up article."""
    return "/".join([name for name in path.split("/") if name in BLOCKS][:-1]), bool(_MARKED.search(path))


class Page:
    """The text blocks of a page with their places in its folded tokens."""

    def __init__(self, html: str):
        tokens, self.texts, self.marked, at, sizes = [], [], [], [], {}
        for kind, value, text in read_page(html):
            if kind == "tag" and value.strip("</>") in BLOCKS:
                tokens.append(value)
            elif kind == "text":
                if value:
                    self.texts.append(text)
                    around, marked = read_path(value)
                    self.marked.append(marked)
                    at.append(len(tokens))
                    sizes[around] = sizes.get(around, 0) + len(text)
                tokens.append("#")
        self.template = max(sorted(sizes), key=sizes.get, default="")
        self.tokens, first = fold_places(tokens)
        self.items = [bisect_right(first, i) - 1 for i in at]

    def wrapper(self) -> list:
        """The wrapper of this page alone."""
        found: list[set[int]] = [set() for _ in self.tokens]
        for item, text in zip(self.items, self.texts):
            found[item].add(checksum(text))
        return [[token, False, sorted(texts)] for token, texts in zip(self.tokens, found)]

    def parts(self) -> str:
        """What ``content`` needs of a page."""
        return json.dumps([self.tokens, self.items, self.marked, self.texts])


def checksum(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"))


def content(parts: str, wrapper: list, sure: bool) -> str:
    """The texts of a page that its template doesn't have itself."""
    tokens, items, marked, texts = json.loads(parts)
    own: dict[int, list[int]] = {}
    for kind, a, b, c, _ in align([[token] for token in tokens], wrapper):
        if kind == "equal":
            own |= {i: wrapper[c + i - a][2] for i in range(a, b) if not wrapper[c + i - a][1]}
    hint = any(marked)
    return "\n".join(
        text for text, item, inside in zip(texts, items, marked)
        if inside >= hint and (inside and not sure or not own.get(item) or checksum(text) not in own[item]))


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, template, wrapper, sure``: a row per template of all pages.

    The wrapper is null if all pages of the template have the same text; ``sure`` tells whether SURE
    pages or more have different ones.
    """

    def run(batches):
        for batch in batches:
            found: dict[tuple[str, str], tuple[list, set[int]]] = {}
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = Page(html.as_py() or "")
                key, text = (host, page.template), checksum("\n".join(page.texts))
                if key in found:
                    wrapper, seen = found[key]
                    found[key] = merge(wrapper, page.wrapper()), seen if len(seen) >= SURE else seen | {text}
                else:
                    found[key] = page.wrapper(), {text}
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in found], pa.string()), pa.array([t for _, t in found], pa.string()),
                 pa.array([json.dumps(w) for w, _ in found.values()], pa.string()), pa.array([sorted(t) for _, t in found.values()], pa.list_(pa.int64()))],
                names=["host", "template", "wrapper", "seen"])

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(set(table["wrapper"].to_pylist()))
        wrapper = json.loads(rows[0])
        for other in rows[1:]:
            wrapper = merge(wrapper, json.loads(other))
        seen = len({text for texts in table["seen"].to_pylist() for text in texts})
        return pa.table({"host": table["host"][:1], "template": table["template"][:1],
                         "wrapper": pa.array([json.dumps(wrapper) if seen > 1 else None], pa.string()), "sure": pa.array([seen >= SURE])})

    found = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(run, "host string, template string, wrapper string, seen array<long>")
    return found.groupBy("host", "template").applyInArrow(join, "host string, template string, wrapper string, sure boolean")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page."""
    shared_dir(pages.sparkSession)
    wrappers = infer_wrappers(pages).checkpoint()
    kind = dict(pages.dtypes)["page_id"]

    def read(batches):
        for batch in batches:
            found = [Page(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array([p.template for p in found], pa.string()), pa.array([p.parts() for p in found], pa.string())],
                names=["page_id", "url", "host", "template", "parts"])

    def match(batches):
        for batch in batches:
            known = {text: json.loads(text or "[]") for text in batch.column(3).unique().to_pylist()}
            texts = [content(parts, known[wrapper], sure) for parts, wrapper, sure in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    found = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).mapInArrow(
        read, f"page_id {kind}, url string, host string, template string, parts string")
    if (wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0) <= BROADCAST_CHARS:
        wrappers = F.broadcast(wrappers)
    return found.join(wrappers, ["host", "template"], "left").select("page_id", "url", "parts", "wrapper", "sure").mapInArrow(match, f"page_id {kind}, url string, text string")
