"""Main text of web pages by classifying the nodes of their document trees.

Boosted trees score every block-level node from its subtree (text, links), its attribute
tokens, depth and siblings.  A page is then decoded as a whole: the labelling with the
highest total score in which everything below a dropped node is dropped too.

The model learns from pages that mark their article and their boilerplate with the
elements made for it.  Each is also rewritten: with lists, quotes and tables in the article
and comments, notices, forms and asides around its end, links and a closing line straight in
the body; with plain elements and telling attributes only; and with all marks hidden, so that
text and link statistics count too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferret.context import ship_package
from ferret.llm.boosting import BoostedTrees

TRAINING_PAGES = 600  # pages that the trees are fitted on, at most

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style template noscript svg iframe object head title select textarea button".split())
RAW = frozenset("script style textarea title".split())
IN_HEAD = frozenset("base head html link meta noscript script style template title".split())  # anything else ends an open head
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul caption".split())
MAIN = frozenset("article main".split())
BOILERPLATE = frozenset("nav aside footer form dialog menu search header".split())
# Start tags that end an open element of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BAD_TOKENS = re.compile(
    r"(?:^|[\W_])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|comments?|disqus|repl(?:y|ies)|share|"
    r"sharing|social|subscribe|newsletter|related|recommend\w*|sidebar|side|aside|widget|nav\w*|menu|breadcrumbs?|header|footer|masthead|login|"
    r"signup|search|pagination|pager|tags?|meta|byline|copyright|legal|skip|toolbar)(?:[\W_]|$)", re.I)
GOOD_TOKENS = re.compile(r"(?:^|[\W_])(?:article\w*|content|main|body|post|entry|story|text)(?:[\W_]|$)", re.I)

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACES = re.compile(r"\s+")
FEATURES = 17


class Page:
    """Block-level nodes of a page in order of their start, and its text runs.

    Text that lies in the body itself makes paragraphs of its own, which can be dropped like others.
    """

    def __init__(self, source: str):
        self.tags, self.parents, self.names = ["html"], [-1], [""]
        self.text, self.linked, self.pieces = [0], [0], [0]
        self.runs: list[tuple[int, int, str]] = []  # node, block, text
        self.block = 0
        self.loose: tuple[int, int] = (-1, 0)  # block and node of the last paragraph made for text in the body itself
        self.read(source)

    def read(self, source: str) -> None:
        open_tags, at = [("html", 0)], 0
        links = 0
        while match := MARKUP.search(source, at):
            self.add_text(source[at : match.start()], open_tags, links)
            at = match.end()
            name = (match[2] or "").lower()
            if not name:
                continue
            if name == "br":
                self.add_text(" ", open_tags, links)
                continue
            if open_tags[-1][0] == "head" and name not in IN_HEAD and not match[1]:
                del open_tags[-1]
            if match[1]:
                depth = next((d for d in range(len(open_tags) - 1, 0, -1) if open_tags[d][0] == name), 0)
                if depth:
                    links -= sum(tag == "a" for tag, _ in open_tags[depth:])
                    del open_tags[depth:]
                self.block += name in BLOCKS
                continue
            if name in RAW:
                # What looks like markup in a script or title is none: reading goes on at the end tag.
                end = re.compile(f"</{name}", re.I).search(source, at)
                at = end.start() if end else len(source)
                if name not in HIDDEN:
                    continue
            if name in BLOCKS:
                self.block += 1
                ended = SIBLINGS.get(name, set()) | {"p"}
                for depth in range(len(open_tags) - 1, 0, -1):
                    tag = open_tags[depth][0]
                    if tag in ended:
                        links -= sum(t == "a" for t, _ in open_tags[depth:])
                        del open_tags[depth:]
                    elif tag in BLOCKS:
                        break
            if name in VOID or match[3].endswith("/"):
                continue
            node = open_tags[-1][1]
            if name in BLOCKS and name not in ("html", "body"):
                node = self.add_node(name, node, " ".join(filter(None, (x for found in NAMES.findall(match[3]) for x in found))))
            links += name == "a"
            open_tags.append((name, node))
        self.add_text(source[at:], open_tags, links)

    def add_node(self, tag: str, parent: int, names: str) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.names.append(names)
        for counts in (self.text, self.linked, self.pieces):
            counts.append(0)
        return len(self.tags) - 1

    def add_text(self, text: str, open_tags: list[tuple[str, int]], links: int) -> None:
        if open_tags[-1][0] == "head" and text and not text.isspace():
            del open_tags[-1]
        if not text or any(tag in HIDDEN for tag, _ in open_tags):
            return
        node = open_tags[-1][1]
        if node == 0:
            if self.loose[0] != self.block:
                if text.isspace():
                    return
                self.loose = self.block, self.add_node("p", 0, "")
            node = self.loose[1]
        self.runs.append((node, self.block, text))
        size = len(text) if not text.isspace() else 0
        self.text[node] += size
        self.linked[node] += size * (links > 0)
        self.pieces[node] += size > 0

    def features(self, hide_marks: bool = False) -> np.ndarray:
        """One row of numbers per node; ``hide_marks`` leaves out what elements and attributes say."""
        n = len(self.tags)
        parents = self.parents
        text, linked, nodes, children = np.array(self.text, float), np.array(self.linked, float), np.ones(n), np.zeros(n)
        own = text.copy()
        depth, place = np.zeros(n), np.zeros(n)
        for k in range(n - 1, 0, -1):
            for counts in (text, linked, nodes):
                counts[parents[k]] += counts[k]
        for k in range(1, n):
            depth[k] = depth[parents[k]] + 1
            place[k] = children[parents[k]]
            children[parents[k]] += 1
        up = np.maximum(parents, 0)
        marks = np.zeros((n, 6))
        if not hide_marks:
            marks[:, 0] = [t in MAIN for t in self.tags]
            marks[:, 1] = [t in BOILERPLATE for t in self.tags]
            marks[:, 2] = [bool(x) and bool(BAD_TOKENS.search(x)) for x in self.names]
            marks[:, 3] = [bool(x) and bool(GOOD_TOKENS.search(x)) for x in self.names]
            for k in range(1, n):
                above = marks[parents[k]]
                marks[k, 4] = max(above[4], above[0], above[3])
                marks[k, 5] = max(above[5], above[1], above[2])
        density = linked / np.maximum(text, 1)
        return np.column_stack([
            marks, np.log1p(text), np.log1p(own), density, density[up], np.log1p(text / nodes), np.minimum(depth, 20), np.log1p(children),
            place / np.maximum(children[up], 1), text / np.maximum(text[up], 1), [t in ("li", "ul", "ol") for t in self.tags], [t == "p" or t[0] == "h" and t[1:].isdigit() for t in self.tags],
        ])

    def marked(self) -> np.ndarray:
        """Whether each node belongs to the marked article or encloses it (for pages that mark one)."""
        inside = np.zeros(len(self.tags), bool)
        for k, tag in enumerate(self.tags):
            bad = (tag in BOILERPLATE and not (tag == "header" and k and inside[self.parents[k]])) or bool(BAD_TOKENS.search(self.names[k]))
            inside[k] = not bad and (tag in MAIN or bool(GOOD_TOKENS.search(self.names[k])) or (k > 0 and inside[self.parents[k]]))
        for k in range(len(inside) - 1, 0, -1):
            inside[self.parents[k]] |= inside[k]
        return inside

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The nodes to keep: the highest sum of scores in which no kept node lies below a dropped one."""
        gain = scores.copy()
        gain[0] = 1e9
        for k in range(len(gain) - 1, 0, -1):
            gain[self.parents[k]] += max(gain[k], 0)
        kept = np.zeros(len(gain), bool)
        kept[0] = True
        for k in range(1, len(gain)):
            kept[k] = kept[self.parents[k]] and gain[k] > 0
        return kept

    def blocks(self, kept: np.ndarray) -> str:
        """Texts of the kept nodes: a line per block, white space joined, references decoded."""
        lines: dict[int, list[str]] = {}
        for node, block, text in self.runs:
            if kept[node]:
                lines.setdefault(block, []).append(html.unescape(text))
        return "\n".join(line for parts in lines.values() if (line := SPACES.sub(" ", "".join(parts)).strip()))


def rewritten(source: str) -> list[str]:
    """The page with a richer article and more boilerplate, and the same built from plain elements."""
    said = re.findall(r"<p>([^<]{20,240})", source)[:5] or ["Some words that stand in a block of their own."]
    a, b, c = said[0], said[len(said) // 2], said[-1]
    article = f"<h2>{a[:40]}</h2><ul><li>{b}</li><li>{c[:60]}</li></ul><blockquote><p>{c}</p></blockquote><table><tr><td>{a[:30]}</td><td>{b[:30]}</td></tr></table>"
    around = (
        f'<div class="notice"><p>{a}</p></div><aside><p>{b}</p><ul><li><a href="/">{a[:30]}</a></li></ul></aside><form><p>{c[:60]}</p></form>'
        f'<section id="comments"><h3>{a[:20]}</h3><div class="comment"><p>{c}</p><p>{b}</p></div></section>')
    rich = re.sub(r"</(article|main)>", lambda end: f"{article}{around}{end[0]}{around}", source, count=1, flags=re.I)
    links = " | ".join(f'<a href="/">{words[:15]}</a>' for words in (a, b, c))
    rich = re.sub(r"<body\b[^>]*>", lambda start: f"{start[0]}{links}", rich, count=1, flags=re.I)
    rich = re.sub(r"</body>", lambda end: f"{c[:40]}{end[0]}", rich, count=1, flags=re.I)
    plain = rich
    for tag, name in (("article", "content"), ("main", "content"), ("nav", "menu"), ("footer", "footer"), ("header", "header"), ("aside", "sidebar")):
        plain = re.sub(rf"<{tag}\b", f'<div class="{name}"', plain, flags=re.I)
        plain = re.sub(rf"</{tag}>", "</div>", plain, flags=re.I)
    return [rich, plain]


def learn_nodes(pages: DataFrame, source: str = "html") -> BoostedTrees | None:
    """Fit the trees on a bounded sample of pages that mark an article (none: no model)."""
    ship_package(pages.sparkSession)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                pages_read = [Page(version) for version in (text, *rewritten(text))]
                parts = [np.column_stack([page.features(), page.marked()])[1:] for page in pages_read]
                hidden = np.column_stack([pages_read[0].features(hide_marks=True), pages_read[0].marked()])[1:]
                rows.append(np.concatenate([*parts, hidden]))
            yield pa.RecordBatch.from_arrays([pa.array([r.astype(np.float32).tobytes() for r in rows], pa.binary())], ["nodes"])

    marking = pages.where(F.lower(source).rlike("<(article|main)[ >]")).select(F.col(source).alias("html"))
    sample = marking.orderBy(F.xxhash64("html"), "html").limit(TRAINING_PAGES).mapInArrow(nodes, "nodes binary").toArrow()
    rows = np.frombuffer(b"".join(sample["nodes"].to_pylist()), np.float32).reshape(-1, FEATURES + 1).astype(float)
    return BoostedTrees().fit(rows[:, :-1], rows[:, -1]) if len(rows) else None


def extract_text(pages: DataFrame, trees: BoostedTrees | None, key: str = "page_id", source: str = "html", carry: tuple[str, ...] = ("url",)) -> DataFrame:
    """(key, carried columns, ``text``): the main text of every page, empty if there is none.

    A null page reads as empty.  Without a model, element names and attribute tokens decide alone.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                read = [Page(text or "") for text in part.column(part.num_columns - 1).to_pylist()]
                rows = np.concatenate([page.features() for page in read])
                scores = trees.score(rows) if trees else np.where(rows[:, 1] + rows[:, 2] > 0, -1.0, 1.0)
                ends = np.cumsum([0, *(len(page.tags) for page in read)])
                texts = [page.blocks(page.decode(scores[a:b])) for page, a, b in zip(read, ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*part.schema.names[:-1], "text"])

    rows = pages.select(key, *carry, source)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{schema}, text string")
