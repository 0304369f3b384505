"""Main text of web pages, found with a site style tree.

The pages of one host are merged into a tree of element paths. A node whose content or layout
differs from page to page carries the pages' own text; one that is alike everywhere is part of
the site's frame. The entropy over the host's pages measures that, and branches of low
importance are removed, and so are texts that most pages of the host repeat. Elements that say
what they are come first: menus, forms, scripts, adverts and comments do not count, and where a
page marks its article, the main text is in there.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.storage import store
from campusflow.operators.joins import join_small_side

# Branches below this importance (0 alike on all pages, 1 different on each) are removed.
MIN_IMPORTANCE = 0.5
# How much of a node's importance its content has; the layout of its parent has the rest.
CONTENT_SHARE = 0.8
# A text in the same place on more than this share of a host's pages, and on so many at least, is
# part of the frame even if its neighbours are not.
REPEATED_SHARE, REPEATED_PAGES = 0.5, 3

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr td th img".split())
# Elements that never hold main text.
FRAME = set("head script style noscript template nav footer aside button select textarea "
            "iframe object svg canvas dialog menu".split())
ARTICLE = {"article", "main"}
FRAME_ROLE = set("navigation banner contentinfo complementary search dialog alert menu "
                 "form".split())
_FRAME_WORD = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|"
               r"breadcrumbs?|sidebar|footer|header|masthead|cookies?|consent|gdpr|notice|popup|"
               r"modal|newsletter|subscribe|related|share|sharing|social|comments?|disqus)")
_PART_WORD = (r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|mobile|bar|box|"
              r"block|body|list|item|links?|icons?|buttons?|form|section|area|widget|wrapper|"
              r"container|inner|slot|unit|signup|overlay|text|posts?|articles?|\d+)")
# A class name counts as a whole: "site-footer" is a frame, "has-sidebar" and "entry-header" not.
_FRAME_NAME = re.compile(rf"(?:^|\s)(?:{_PART_WORD}[_-]+)*{_FRAME_WORD}"
                         rf"(?:[_-]+(?:{_FRAME_WORD}|{_PART_WORD}))*(?:$|\s)")
# Lists of other texts, which can be longer than the page's own.
_OTHER_TEXTS = re.compile(r"(?:^|[\s_-])(?:related|comments?|disqus)(?:$|[\s_-])")
# An open element of the first set ends where one of the second starts.
_ENDED_BY = {"p": set("address article aside blockquote details div dl fieldset footer form h1 "
                      "h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
             "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# Elements an end tag of which does not close what is open outside them.
_SCOPE = {"table", "td", "th", "article", "body", "html"}

PAGE = ("marked boolean, blocks array<struct<path: string, text: string>>, "
        "layouts array<struct<path: string, children: string>>")
_PAGE = pa.struct([
    ("marked", pa.bool_()),
    ("blocks", pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))),
    ("layouts", pa.list_(pa.struct([("path", pa.string()), ("children", pa.string())])))])


def fingerprint(path: str) -> str:
    """A short name for the place of an element, however deep it stands."""
    return hashlib.blake2b(path.encode("utf-8", "replace"), digest_size=8).hexdigest()


class PageParser(HTMLParser):
    """Reads one page into text blocks with their element paths, leaving out its frame.

    A form, or an element named like a frame, is a wrapper of the page and not its frame if it
    holds the ``main`` element or most of the page's text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: tag, path (the parent's fingerprint and the element's own name), whether in
        # the frame, whether in an article, child tags, and the numbers of the possible frames
        # around the content.
        self.open: list[tuple[str, str, bool, bool, list[str], tuple[int, ...]]] = [
            ("", "", False, False, [], ())]
        self.blocks: list[tuple[str, str, bool, tuple[int, ...]]] = []
        self.layouts: list[tuple[str, str, tuple[int, ...]]] = []
        self.n_possible = 0
        self.wrappers: set[int] = set()
        self.text: list[str] = []

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed; counting them takes time."""
        return j

    def _end_block(self) -> None:
        words = "".join(self.text).split()
        self.text = []
        if words:
            holder = next(x for x in reversed(self.open) if x[0] not in INLINE)
            self.blocks.append((holder[1], " ".join(words), holder[3], holder[5]))

    def _close(self, depth: int) -> None:
        """Close the elements from the given depth on."""
        if any(x[0] not in INLINE for x in self.open[depth:]):
            self._end_block()
        for tag, path, frame, _, children, possible in self.open[depth:]:
            if not frame and children and tag not in INLINE:
                self.layouts.append((fingerprint(path), " ".join(children), possible))
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "td", "th"):
            self.text.append(" ")
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if tag in _ENDED_BY.get(name, ()):
                self._close(depth)
                continue
            if name not in INLINE and name not in _ENDED_BY:
                break
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            return
        _, path, frame, article, children, possible = self.open[-1]
        if tag not in INLINE:
            self._end_block()
            if children[-1:] != [tag]:
                children.append(tag)
        given = {k: v or "" for k, v in attrs}
        label = f"{given.get('class', '')} {given.get('id', '')}".strip().lower()
        named = (given.get("role", "").lower() in FRAME_ROLE
                 or tag not in ("html", "body") and bool(_FRAME_NAME.search(label)))
        may_wrap = tag not in INLINE and not article and not _OTHER_TEXTS.search(label)
        frame = (frame or tag in FRAME or (tag == "header" and not article)
                 or "hidden" in given or named and not may_wrap)
        if not frame and tag == "main":
            self.wrappers.update(possible)
        if not frame and (named or tag == "form"):
            self.n_possible += 1
            possible = (*possible, self.n_possible)
        name = f"{tag}.{label.replace('/', '-')}" if label else tag
        self.open.append((tag, f"{fingerprint(path)}/{name}", frame, article or tag in ARTICLE, [],
                          possible))

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not any(x[0] == "p" for x in self.open):
            self._end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                return
            if self.open[depth][0] in _SCOPE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)

    def finish(self) -> dict:
        self.close()
        self._close(1)
        self._end_block()
        inside: Counter[int] = Counter()
        for _, text, _, possible in self.blocks:
            inside.update(dict.fromkeys(possible, len(text)))
        half = sum(len(text) for _, text, _, _ in self.blocks) / 2
        wrappers = self.wrappers | {k for k, n in inside.items() if n > half}
        blocks = [b for b in self.blocks if wrappers.issuperset(b[3])]
        marked = any(article for _, _, article, _ in blocks)
        return {"marked": marked,
                "blocks": [{"path": p, "text": t} for p, t, article, _ in blocks
                           if article or not marked],
                "layouts": [{"path": p, "children": c} for p, c, possible in self.layouts
                            if wrappers.issuperset(possible)]}


def parse_page(html: str) -> dict:
    """The text blocks of a page outside its frame; only those of its article if it marks one."""
    parser = PageParser()
    parser.feed(html)
    return parser.finish()


def _parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array([parse_page(p.as_py() or "") for p in pages], type=_PAGE)


def _entropy(values: DataFrame) -> DataFrame:
    """How evenly the values of each (host, path) differ: 0 all alike, 1 all different.

    A node seen once is important: nothing shows that it belongs to the frame.
    """
    counts = values.groupBy("host", "path", "value").agg(F.count("*").alias("n"))
    total = F.sum("n")
    return counts.groupBy("host", "path").agg(
        F.when(total > 1, 1 - F.sum(F.col("n") * F.log("n")) / (total * F.log(total)))
        .otherwise(1.0).alias("entropy"))


def _heading(path: Column, levels: str = "1-6") -> Column:
    return path.rlike(rf"/h[{levels}](?:\.[^/]*)?$")


def _different_pages(parsed: DataFrame) -> DataFrame:
    """(host, blocks, layouts) of each different content of a host, texts as fingerprints.

    Copies of a page repeat its own text and do not show that it belongs to the frame. The title of
    an article belongs to it, even if several articles share it, and is left out here.
    """
    def nodes(items: Column, value: str) -> Column:
        return F.transform(items, lambda n: F.struct(
            n["path"].alias("path"), F.xxhash64(n[value]).alias("value")))

    texts = F.filter("page.blocks", lambda b: ~(F.col("page.marked") & _heading(b["path"], "1")))
    return parsed.select("host", F.xxhash64("page").alias("content"),
                         F.array_distinct(nodes(texts, "text")).alias("blocks"),
                         nodes(F.col("page.layouts"), "children").alias("layouts")) \
        .dropDuplicates(["host", "content"]).drop("content")


def site_style_tree(pages: DataFrame) -> DataFrame:
    """(host, path, importance) of the nodes with text, over all different pages of each host."""
    blocks = pages.select("host", F.inline("blocks"))
    # The path of a block begins with the fingerprint of its parent.
    layouts = pages.select("host", F.inline("layouts"))
    parent = F.regexp_replace("path", "/[^/]*$", "")
    return _entropy(blocks).withColumn("parent", parent).join(
        _entropy(layouts).select("host", F.col("path").alias("parent"),
                                 F.col("entropy").alias("layout")),
        ["host", "parent"], "left").select(
        "host", "path", (CONTENT_SHARE * F.col("entropy") + (1 - CONTENT_SHARE)
                         * F.coalesce("layout", "entropy")).alias("importance"))


def site_frames(parsed: DataFrame, min_importance: float) -> DataFrame:
    """(host, frame): fingerprints of the paths, and of texts at a path, that are its frame."""
    pages = _different_pages(parsed)
    paths = site_style_tree(pages).where(F.col("importance") < min_importance)
    texts = pages.select("host", F.inline("blocks")).groupBy("host", "path", "value").agg(
        F.count("*").alias("n")).where(F.col("n") >= REPEATED_PAGES).join(
        pages.groupBy("host").agg(F.count("*").alias("n_pages")), "host").where(
        F.col("n") > REPEATED_SHARE * F.col("n_pages"))
    return paths.select("host", F.xxhash64("path").alias("node")).unionByName(
        texts.select("host", F.xxhash64("path", "value").alias("node"))) \
        .groupBy("host").agg(F.collect_set("node").alias("frame"))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", out: str = "text",
                      min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """Replace ``html`` by ``out``, the page's main text; other columns stay.

    Character references are decoded, white space inside a block is one blank, and blocks are
    joined in page order by an empty line. A page without main text, or a null one, has an empty
    text. A column named ``out`` is replaced. Pages without a url are judged as one host's.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z]+://(?:[^/@]*@)?([^/:?#]*)", 1),
                      F.lit(""))
    parsed = store(pages.withColumns({"_page": F.arrow_udf(_parse, PAGE)(html), "_host": host})
                   .drop(html))
    frames = store(site_frames(parsed.select(F.col("_host").alias("host"),
                                             F.col("_page").alias("page")), min_importance)
                   .select(F.col("host").alias("_host"), F.col("frame").alias("_frame")))

    def in_frame(block: Column) -> Column:
        return (F.array_contains("_frame", F.xxhash64(block["path"]))
                | F.array_contains("_frame", F.xxhash64(block["path"], F.xxhash64(block["text"]))))

    def joined(blocks: Column) -> Column:
        return F.array_join(F.transform(blocks, lambda b: b["text"]), "\n\n")

    whole = joined(F.col("_page.blocks"))
    # Inside an article repetition alone does not make a frame: what stands between its own texts
    # stays, and so do headings with a text of its own below them.
    blocks = F.col("_page.blocks")
    repeated = F.transform(blocks, lambda b: in_frame(b) | _heading(b["path"]))
    first = F.array_position(repeated, False).cast("int")
    last = (F.size(blocks) + 1 - F.array_position(F.reverse(repeated), False)).cast("int")
    article = F.concat(
        F.filter(F.slice(blocks, 1, first - 1), lambda b: ~in_frame(b) | _heading(b["path"])),
        F.slice(blocks, first, last - first + 1),
        F.filter(F.slice(blocks, last + 1, F.size(blocks)), lambda b: ~in_frame(b)))
    own = joined(F.when(F.col("_page.marked") & (first > 0), article)
                 .otherwise(F.filter(blocks, lambda b: ~in_frame(b))))
    # Where most of a marked article seems to be frame, its host has edited copies of it.
    copied = F.col("_page.marked") & (2 * F.length(own) < F.length(whole))
    text = F.when(F.col("_frame").isNull() | copied, whole).otherwise(own)
    return join_small_side(parsed, frames, ["_host"], "left").withColumn(out, text) \
        .drop("_page", "_host", "_frame")
