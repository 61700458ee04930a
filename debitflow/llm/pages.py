"""Main text of web pages, by the template that pages of one host share.

Elements (tag and class) and text blocks (with the containers around them) are
the tokens of a page.  Tokens that occur equally often on the same pages of a
host form an equivalence class.  Text in a class with an element, or on most
pages of the host, belongs to the template and is removed, as are menus, adverts
and other furniture known by name.  All slots that remain are the page's own
text, whichever container they stand in.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.session import cut_lineage

#: Elements without text of the article, by tag and by words in class, id or role.
FURNITURE_TAGS = {"nav", "header", "footer", "aside", "form", "script", "style", "head", "noscript", "template",
                  "iframe", "svg", "button", "select", "textarea", "dialog", "menu", "object", "canvas"}
FURNITURE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "nav", "menu", "navbar",
                   "header", "footer", "sidebar", "aside", "comments", "comment", "replies", "notice", "cookie",
                   "cookies", "consent", "popup", "modal", "newsletter", "subscribe", "share", "social", "related",
                   "breadcrumb", "breadcrumbs", "search", "login", "disclaimer"}
RAW_TEXT = {"script", "style", "textarea", "title", "noscript", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
CONTAINERS = {"body", "main", "article", "section", "div", "td", "table"}
#: What an open element of the key implies the end of, when its own kind starts again.
CLOSED_BY = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Template texts that may be sent to every task; beyond it they are joined.
MOST_TEXTS = 100_000
#: Fewer different pages don't tell a template from chance.
LEAST_PAGES = 5

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)"
                     r"|<[a-zA-Z][^>]*\Z", re.S)
_NAMES = re.compile(r"(?:\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))", re.I)
_SPACE = re.compile(r"\s+")


def _classes(attributes: str) -> str:
    return " ".join(sorted(" ".join(a or b or c for k, a, b, c in _NAMES.findall(attributes) if k.lower() == "class")
                           .lower().split())) if attributes else ""


def _blocks(page: str, elements: Counter | None = None) -> Iterator[tuple[tuple[str, ...], str]]:
    """The text blocks of a page outside furniture, with the containers around each (outermost first).

    Counts all elements of the page in ``elements``.
    """
    open_tags: list[tuple[str, str, bool]] = []  # tag, container name or "", furniture
    hidden, at, text = 0, 0, []

    def block() -> tuple[tuple[str, ...], str] | None:
        words = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        return (tuple(name for _, name, _ in open_tags if name), words) if words else None

    while True:
        mark = _MARKUP.search(page, at)
        if not hidden:
            text.append(page[at:mark.start() if mark else len(page)])
        if mark is None:
            break
        at, tag = mark.end(), (mark[2] or "").lower()
        if not tag:
            continue
        if elements is not None and not mark[1]:
            elements[f"{tag}.{_classes(mark[3])}"] += 1
        if tag in INLINE:
            if tag == "br" and not hidden:
                text.append(" ")
            if tag != "br" and tag not in VOID and not mark[1] and _furniture(tag, mark[3]):
                hidden += 1
                open_tags.append((tag, "", True))
            elif mark[1] and open_tags and open_tags[-1][0] == tag:
                hidden -= open_tags.pop()[2]
            continue
        if done := block():
            yield done
        if mark[1]:
            if any(t == tag for t, _, _ in open_tags):
                while open_tags:
                    closed, _, furniture = open_tags.pop()
                    hidden -= furniture
                    if closed == tag:
                        break
            continue
        if tag in VOID:
            continue
        if tag in CLOSED_BY and open_tags and open_tags[-1][0] == tag:
            hidden -= open_tags.pop()[2]
        if tag in RAW_TEXT:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        furniture = _furniture(tag, mark[3])
        hidden += furniture
        open_tags.append((tag, f"{tag}.{_classes(mark[3])}" if tag in CONTAINERS else "", furniture))
    if done := block():
        yield done


def _furniture(tag: str, attributes: str) -> bool:
    if tag in FURNITURE_TAGS:
        return True
    names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(attributes)).lower()
    return tag not in ("body", "html", "article", "main") and not FURNITURE_NAMES.isdisjoint(re.split(r"[\s_-]+", names))


def _number(path: tuple[str, ...], text: str) -> int:
    """A number for a text block, by its text and the kinds of containers around it."""
    key = "/".join([*(name.partition(".")[0] for name in path), text])
    return int.from_bytes(hashlib.blake2b(key.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each element and each text block occurs on each page; the page itself counts as an element."""
    for batch in batches:
        out = []
        for page, host, source in zip(*(batch.column(c).to_pylist() for c in ("page", "host", "html")), strict=True):
            elements = Counter([""])
            texts = Counter(_number(path, text) for path, text in _blocks(source, elements))
            out += [(host, page, True, _number((), name), n) for name, n in elements.items()]
            out += [(host, page, False, token, n) for token, n in texts.items()]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()), strict=True)],
                names=["host", "page", "element", "token", "times"])


def template_texts(pages: DataFrame) -> DataFrame:
    """Columns host and template: numbers of the text blocks that belong to the template of a host's pages.

    ``pages`` has host and html.  Equal pages of a host count once.  The
    occurrence vector of a token is kept as one hash of its pages and
    occurrences, so a host with any number of pages is aggregated in parts.
    """
    tokens = pages.select(F.xxhash64("html").alias("page"), "host", "html").mapInArrow(
        _occurrences, "host string, page long, element boolean, token long, times long").distinct()
    vectors = tokens.groupBy("host", "element", "token").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("pages")).where(
            F.col("pages") >= LEAST_PAGES)
    classes = vectors.groupBy("host", "vector").agg(
        F.max("element").alias("element"), F.max("pages").alias("pages"),
        F.collect_list(F.when(~F.col("element"), F.col("token"))).alias("texts"))
    hosts = classes.groupBy("host").agg(F.max("pages").alias("all"), F.collect_list(F.when(
        F.size("texts") > 0, F.struct("element", "pages", "texts"))).alias("classes"))
    return hosts.select("host", F.flatten(F.transform(
        F.filter("classes", lambda c: c["element"] | (2 * c["pages"] > F.col("all"))), lambda c: c["texts"]))
        .alias("template")).where(F.size("template") > 0)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Columns page_id, url, text and n_chars, one row per row of ``pages``.

    Text blocks are decoded, their white space runs become one space, and they
    are joined by line feeds in page order.  Null, empty and blank pages give an
    empty text, and so do pages of nothing but furniture and template.  A null or odd url counts as a host of its own kind.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).alias("html"),
                         F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)),
                                    F.lit("")).alias("host"))
    templates = cut_lineage(template_texts(pages))
    if (templates.agg(F.sum(1 + F.size("template"))).first()[0] or 0) <= MOST_TEXTS:
        templates = F.broadcast(templates)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, template in zip(*(batch.column(c).to_pylist() for c in ("html", "template")), strict=True):
                template = set(template or ())
                texts.append("\n".join(block[1] for block in _blocks(source)
                                       if not template or _number(*block) not in template))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    joined = pages.join(templates, "host", "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(extract, T.StructType([
        joined.schema["page_id"], joined.schema["url"], T.StructField("text", T.StringType()),
        T.StructField("n_chars", T.LongType())]))
