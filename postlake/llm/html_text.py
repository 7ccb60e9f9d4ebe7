"""Main text of web pages, found with a style tree of each site.

All pages of a host are merged into one tree: a node stands for the elements
with the same tags, classes and ids from the root down. For every node Spark
counts how pages present it (which children it has) and what it says. Where
presentation and content are the same on page after page, their entropy and
so the node's importance is low: it is a menu, notice or footer, and is cut
from every page of the site.

Two things are settled before counting. Elements whose tag, role or class says
that they are not the article are not content, unless a form or an element with
such a class holds most of the page. An article or main element is never cut as
a whole. Sites with few pages can't tell by counting, so there these rules
decide alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

Block = tuple[tuple[str, ...], str]
"""Where in the tree a block of text stands, and what it says."""
DEEPEST = 200
"""Elements nested deeper than this count as part of the one at this depth."""

LEAST_PAGES = 8
"""Pages that must have a node for its importance to count."""
LEAST_IMPORTANCE = 0.2
"""... and its share of the whole page's importance, below which it is cut."""
TOKENS = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^=>]|=\s*(?:"[^"]*(?:"|$)|'[^']*(?:'|$))?)*+)(?:>|$)""", re.S)
"""Comments, declarations and tags. A quote opens a value only after an equals sign."""
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
WHITE = re.compile(r"\s+")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
"""Elements whose content is not markup up to their end tag."""
ASIDE = {*RAW, "head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "canvas", "object", "audio", "video"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img"}
CLOSES = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
"""Open elements that a start tag ends; any block also ends a paragraph."""
WORDS = ("ads?|adverts?|advertisements?|sponsor(?:ed)?|promos?|promotions?|banners?|menus?|nav|navbar|navigation|breadcrumbs?|sidebars?|header|footer|"
         "masthead|cookies?|consent|notices?|alerts?|popups?|modals?|newsletters?|subscribe|signup|login|share|sharing|social|related|recommended|"
         "widgets?|comments?|respond|replies|disqus|copyright|pagination|pager")
NOISE = re.compile(rf"(?<!\S)(?:(?:{WORDS})(?=[-_\d\s]|$)|(?!no-|has-|with-|without-)\S*[-_](?:{WORDS})(?!\S))", re.I)
"""Class names and ids of what is not the article."""
COMMENTS = re.compile("comment|respond|repl(?:y|ies)|disqus", re.I)
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}
MAIN = {"article", "main"}
KEPT = MAIN | {"html", "body"}


class Aside(NamedTuple):
    """An element that does not look like content: how deep it stands, in which other one, and whether it may be a mere wrapper."""

    depth: int
    outer: int
    wrapper: bool


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order.

    Elements that are not content by their tag, role or class are left out,
    but for a form or an element with such a class that holds over half of the text.
    """
    found, asides = _parse(html)
    held = [0] * (len(asides) + 1)
    for _, said, aside in found:
        held[aside] += len(said)
    total, left_out = sum(held), [False] * (len(asides) + 1)
    for i in range(len(asides), 0, -1):  # inner ones first
        if asides[i - 1].wrapper and 2 * held[i] > total:
            held[asides[i - 1].outer] += held[i]
        else:
            left_out[i] = True
    for i, aside in enumerate(asides, 1):
        left_out[i] |= left_out[aside.outer]
    return [(place, said) for place, said, aside in found if not left_out[aside]]


def _parse(html: str) -> tuple[list[tuple[tuple[str, ...], str, int]], list[Aside]]:
    """All blocks, each with the number (from 1) of the innermost aside that it stands in, or 0."""
    path: list[tuple[str, str]] = []  # tag, and tag with class and id
    found, asides = [], []
    within = 0
    text: list[str] = []
    at, inside_main = 0, 0

    def finish() -> None:
        said = WHITE.sub(" ", unescape("".join(text))).strip()
        text.clear()
        if said:
            found.append((tuple(x[1] for x in path[: 2 * DEEPEST] if x[0] not in INLINE)[:DEEPEST], said, within))

    while at < len(html):
        token = TOKENS.search(html, at)
        text.append(html[at : token.start() if token else len(html)])
        if not token:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append("\n")
            continue
        if tag not in INLINE:
            finish()
        if token[1]:
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if depth is not None:
                inside_main -= sum(x[0] in MAIN for x in path[depth:])
                del path[depth:]
        elif tag not in INLINE:
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] not in INLINE), None)
            if depth is not None and path[depth][0] in CLOSES.get(tag, set()) | {"p"}:
                del path[depth:]
        while within and asides[within - 1].depth > len(path):
            within = asides[within - 1].outer
        if token[1]:
            continue
        if tag in VOID or token[3].endswith("/") and tag not in RAW:
            continue
        marks = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(token[3])}
        name = " ".join([tag, *marks.get("class", "").split(), *re.sub(r"\d+", "0", marks.get("id", "")).split()])
        path.append((tag, name))
        noise = None if tag in KEPT else NOISE.search(marks.get("class", "")) or NOISE.search(marks.get("id", ""))
        aside = (tag in ASIDE or noise) and not (inside_main and "header" in (tag, noise and noise[0].lower()[-6:]))
        never = "hidden" in marks or marks.get("role", "").lower() in ROLES
        inside_main += tag in MAIN
        if aside or never:
            finish()
            wrapper = not never and (tag == "form" or tag not in ASIDE and not COMMENTS.search(name))
            asides.append(Aside(len(path), within, wrapper))
            within = len(asides)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
            at = end.start() if end else len(html)
    finish()
    return found, asides


def node_names(path: tuple[str, ...], known: dict[tuple[int, str], int]) -> Iterator[int]:
    """A hash for each element of the path that tells it and all elements around it."""
    node = 0
    for name in path:
        key = node, name
        if key not in known:
            known[key] = digest(f"{node}>{name}")
        node = known[key]
        yield node


def digest(text: str) -> int:
    return xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every node of every page, how it presents itself and what it says, as hashes."""
    for batch in batches:
        out: list[tuple] = []
        for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            style: dict[int, list[str]] = {}
            said: dict[int, list[str]] = {}
            known: dict[tuple[int, str], int] = {}
            for path, text in blocks(html or ""):
                own = str(digest(text))
                for node, child in zip(node_names(path, known), (*path[1:], "#text"), strict=False):
                    children = style.setdefault(node, [])
                    if not children or children[-1] != child:
                        children.append(child)
                    said.setdefault(node, []).append(own)
            out += [(host, n, digest(">".join(style[n])), digest(" ".join(said[n]))) for n in style]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, (pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                                         ["host", "node", "style", "content"])


def site_styles(pages: DataFrame) -> DataFrame:
    """Importance of every node of every host's tree; ``pages`` has ``host`` and ``html``.

    The importance is the larger of two entropies over the node's pages, that
    of its presentation and that of its content, as a share of the most they
    can be. Returns ``host``, ``node``, ``pages`` and ``importance``.
    """
    seen = pages.mapInArrow(_nodes, "host string, node long, style long, content long")
    counts = seen.groupBy("host", "node", "style", "content").agg(F.count("*").alias("n"))
    entropy = lambda by: (counts.groupBy("host", "node", by).agg(F.sum("n").alias("n")).groupBy("host", "node")
                          .agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("own"))
                          .select("host", "node", "pages", F.when(F.col("pages") > 1, 1 - F.col("own") / F.col("pages") / F.log("pages")).otherwise(1.0).alias(by)))
    return (entropy("content").join(entropy("style").drop("pages"), ["host", "node"])
            .select("host", "node", "pages", F.greatest("style", "content").alias("importance")))


def main_text(html: str, cut: set[int]) -> str:
    """The page's blocks without those below a node in ``cut``, one to a line.

    If article or main elements say at least half of that, what stands outside
    is left out, but for a heading of the first rank.
    """
    found, known = [], {}
    for path, text in blocks(html):
        inside = next((i for i, x in enumerate(path) if x.split(" ")[0] in MAIN), None)
        # Plain elements inside an article are its own text, even where sites repeat it.
        removed = cut and any(node in cut and (inside is None or i < inside or " " in path[i]) for i, node in enumerate(node_names(path, known)))
        if not removed:
            found.append((inside is not None, bool(path) and path[-1].split(" ")[0] == "h1", text))
    only = 2 * sum(len(x[2]) for x in found if x[0]) >= sum(len(x[2]) for x in found)
    return "\n".join(text for inside, title, text in found if inside or title or not only)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            part = batch.slice(low, 256)
            texts = [main_text(html or "", set(cut or ())) for html, cut in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page.

    Returns one row per row of ``pages``: the ID, ``url``, ``text`` and
    ``n_chars`` (its code points). Blocks are in page order with one line end
    between; white space inside a block is one space. Null, empty and wholly
    left-out pages have an empty text. Pages without a host in their URL are
    cleaned by tags, roles and classes only. Other columns are ignored; an
    empty table gives no rows.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).cast("string").alias("html"), host.alias("host"))
    nodes = site_styles(pages.where("host <> ''").select("host", "html"))
    whole = nodes.groupBy("host").agg(F.max("importance").alias("most"))
    cut = (nodes.where(F.col("pages") >= LEAST_PAGES).join(whole, "host")
           .where(F.col("importance") < LEAST_IMPORTANCE * F.col("most"))
           .groupBy(F.col("host").alias("site")).agg(F.collect_list("node").alias("cut")))
    return (pages.join(cut, pages["host"] == cut["site"], "left").select("id", "url", "html", "cut")
            .mapInArrow(_extract, f"id {pages.schema['id'].dataType.simpleString()}, url string, text string, n_chars long")
            .withColumnsRenamed({"id": id_column, "url": url_column}))
