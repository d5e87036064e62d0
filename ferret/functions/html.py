"""HTML to text: title, visible body text and meta tags, as vectorised functions.

The parsing is a small per-page helper (regular expressions and the standard
library's entity decoder) run inside slices of Arrow batches; Spark distributes the pages.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column

from ferret.context import ship_package
from ferret.functions.slices import sliced_udf
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Block-level, list and table elements of HTML: a space is inserted where one opens or closes.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol option p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)

_ATTRS = r"""(?:"[^"]*"|'[^']*'|[^'">])*"""
# Comments, scripts and styles: whichever starts first hides what looks like another within it.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b" + _ATTRS + r">.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TITLE = re.compile(r"<title\b" + _ATTRS + r">(.*?)(?:</title\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(/?)([A-Za-z][A-Za-z0-9]*)(" + _ATTRS + r")>|<![^>]*>|<\?[^>]*>", re.S)
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""", re.S)
_WS = re.compile(r"\s+")


def _shown(doc: str) -> str:
    """A page without comments, and with a space for each script or style."""
    return _HIDDEN.sub(lambda m: " " if m[1] else "", doc)


def _attrs(text: str) -> list[tuple[str, str | None]]:
    out = []
    for m in _ATTR.finditer(text):
        val = m.group(2) if m.group(2) is not None else m.group(3) if m.group(3) is not None else m.group(4)
        out.append((m.group(1).lower(), val))
    return out


def _visible(fragment: str) -> str:
    """Text of an HTML fragment: tags dropped, block tags as spaces, img alt as [alt]."""

    def tag(m: re.Match) -> str:
        name = m.group(2)
        if name is None:
            return ""
        name = name.lower()
        if name == "img" and not m.group(1):
            for key, val in _attrs(m.group(3) or ""):
                if key == "alt" and val is not None:
                    return "[" + val + "]"
            return ""
        return " " if name in BLOCK_TAGS else ""

    return html.unescape(_TAG.sub(tag, fragment))


def page_text(doc: str | None) -> tuple[str, str]:
    """(title, body) of one page; the body starts with the title."""
    if doc is None:
        return "", ""
    doc = _shown(doc)
    m = _TITLE.search(doc)
    title = ""
    if m:
        title = _WS.sub(" ", _visible(m.group(1))).strip()
        doc = doc[: m.start()] + " " + doc[m.end():]
    rest = _WS.sub(" ", _visible(doc)).strip()
    body = (title + " " + rest).strip() if title else rest
    return title, body


def page_meta(doc: str | None) -> dict[str, str] | None:
    """Lower-cased ``name``/``http-equiv`` to ``content`` of the meta tags; last wins."""
    if doc is None:
        return None
    doc = _shown(doc)
    meta: dict[str, str] = {}
    for m in _TAG.finditer(doc):
        if m.group(2) is None or m.group(1) or m.group(2).lower() != "meta":
            continue
        key = content = None
        for k, v in _attrs(m.group(3) or ""):
            if v is None:
                continue
            if k in ("name", "http-equiv"):
                key = v
            elif k == "content":
                content = v
        if key is not None and content is not None:
            meta[html.unescape(key).lower()] = html.unescape(content).lower()
    return meta or None


_TEXT_TYPE = T.StructType([T.StructField("title", T.StringType()), T.StructField("body", T.StringType())])


def _as_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).decode("utf-8", errors="replace")
    return v


def _page_texts(docs: pa.Array) -> pa.Array:
    pairs = [page_text(_as_text(d)) for d in docs.to_pylist()]
    return pa.StructArray.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["title", "body"])


def _page_metas(docs: pa.Array) -> pa.Array:
    metas = [page_meta(_as_text(d)) for d in docs.to_pylist()]
    return pa.array([m and list(m.items()) for m in metas], pa.map_(pa.string(), pa.string()))


_page_text_udf = sliced_udf(_page_texts, _TEXT_TYPE)
_page_meta_udf = sliced_udf(_page_metas, T.MapType(T.StringType(), T.StringType()))


def html_text(col: Column | str) -> Column:
    """struct(title, body) of an HTML string or UTF-8 bytes column."""
    ship_package()
    return _page_text_udf(F.col(col) if isinstance(col, str) else col)


def html_meta(col: Column | str) -> Column:
    """map<string,string> of the meta tags of an HTML string or bytes column."""
    ship_package()
    return _page_meta_udf(F.col(col) if isinstance(col, str) else col)


def summary(title: Column, body: Column, length: int = 200) -> Column:
    """The first ``length`` characters of a page's text after its title, or the title if nothing else follows."""
    rest = F.trim(F.when(body.startswith(title), F.substr(body, F.length(title) + 1)).otherwise(body))
    head = F.trim(F.substring(rest, 1, length))
    return (
        F.when(F.length(title) == 0, F.trim(F.substring(body, 1, length)))
        .when((head == "") | rest.startswith(title), title)
        .otherwise(head)
    )
