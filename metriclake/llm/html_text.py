"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from metriclake.llm.batches import Batches, map_batches, slices

# Comments, tags (values in quotes right after "=" may hold ">"), and an unfinished tag at the end.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S
)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VALUES = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""")
HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])""", re.I)
INVISIBLE = re.compile(r"""aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math xmp noembed noframes".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
IN_HEAD = frozenset("base link meta noscript script style template title".split())
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())  # their end tags are optional
BOILERPLATE_TAGS = frozenset(
    "head nav footer aside form menu search dialog button select option canvas object audio video".split()
) | RAW
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner banners breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr login menu menubar modal nav navbar "
    "navigation newsletter notice notices notification pagination pager popup promo promoted related replies respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
CONTENT_NAMES = frozenset("article body content entry main page post story text".split())
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words beside which a boilerplate word in an id still means boilerplate: "related-posts", but not "related-work".
PLACE_WORDS = frozenset(
    "area articles bar block bottom box button buttons container form icons inner items links list posts section slot stories top wrap wrapper".split()
)
ABOUT_OTHERS = frozenset("has no with without".split())  # "has-sidebar" is not a sidebar


class Page:
    """The tree of a page as parallel lists in page order; a parent comes before its children."""

    def __init__(self, html: str):
        self.parent, self.tag, self.kind, self.attributes = [-1], ["body"], [""], [""]
        self.texts: list[tuple[int, int, str]] = []  # node, block number, raw text
        self._open, self._block = [0], 0
        self._times_open = Counter()
        at = 0
        while found := MARKUP.search(html, at):
            self._text(html[at : found.start()])
            at = found.end()
            tag = (found[2] or "").lower()
            if tag in BLOCKS:
                self._block += 1
            if not tag:
                continue
            if found[1]:
                self._close(tag)
            elif tag == "br":
                self._text(" ")
            elif tag not in VOID:
                self._begin(tag, found[3])
                if tag in ("svg", "math") and found[3].endswith("/"):
                    self._close(tag)
                elif tag in RAW:
                    end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                    at = end.end() if end else len(html)
                    self._close(tag)
        self._text(html[at:])
        self.dropped = self._dropped()

    def _text(self, raw: str) -> None:
        if raw:
            self.texts.append((self._open[-1], self._block, raw))

    def _begin(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self._close("head")  # its end tag may be missing
        if tag in BLOCKS:
            self._close("p", within=("table", "td", "th", "button"))
        if tag in CLOSED_BY_SAME:
            self._close(tag, within=("ul", "ol", "dl", "table", "select"))
        above = self._open[-1]
        self.parent.append(above)
        self.tag.append(tag)
        self.kind.append(self._boilerplate(tag, attributes))
        self.attributes.append(attributes)
        self._open.append(len(self.tag) - 1)
        self._times_open[tag] += 1

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        if not self._times_open[tag]:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            name = self.tag[self._open[depth]]
            if name == tag:
                self._times_open.subtract(self.tag[node] for node in self._open[depth:])
                del self._open[depth:]
                return
            if name in within:
                return

    def _boilerplate(self, tag: str, attributes: str) -> str:
        """What makes an element look like boilerplate: its "tag", its "name" or that of "comments", or being "hidden"."""
        if tag in ("html", "body", "article", "main"):
            return ""
        if tag == "form":
            return "name"  # some sites put the whole page in one
        if tag in BOILERPLATE_TAGS:
            return "tag"
        if tag == "header" and not self._times_open["article"] and not self._times_open["main"]:
            return "tag"
        if not attributes:
            return ""
        if HIDDEN.search(VALUES.sub("=", attributes)) or INVISIBLE.search(attributes):
            return "hidden"
        inside = self._times_open["article"] or self._times_open["main"]
        kinds = set()
        for attribute, *values in NAMES.findall(attributes):
            of_text = attribute.lower() == "id" and (tag in HEADINGS or inside)  # often made from the words of a heading
            for name in "".join(values).lower().split():
                parts = re.split(r"[\W_]+", name)
                words = BOILERPLATE_NAMES.intersection(parts)
                if parts[0] in ABOUT_OTHERS or not words or (of_text and (tag in HEADINGS or not PLACE_WORDS.union(words).issuperset(parts))):
                    continue
                kinds.add("name" if COMMENT_NAMES.isdisjoint(words) else "comments")
        return min(kinds, default="")

    def container(self, node: int) -> int:
        """The outermost article around a node, else main element, else element named as content; else the node itself."""
        found = {}
        at = node
        while at > 0:
            if self.tag[at] in ("article", "main"):
                found[self.tag[at]] = at
            elif self.tag[at] not in ("html", "body") and any(
                CONTENT_NAMES.issuperset(re.split(r"[\W_]+", name))
                for _, *names in NAMES.findall(self.attributes[at]) for name in "".join(names).lower().split()
            ):
                found["named"] = at
            at = self.parent[at]
        return found.get("article") or found.get("main") or found.get("named") or node

    def _dropped(self) -> list[bool]:
        """Whether each node is in boilerplate.

        What looks like boilerplate but holds the main element, the longest
        article or most of the page's text is a wrapper and stays.  Links and
        reader comments do not count as text here.
        """
        size = len(self.tag)
        aside, silent, marked = [False] * size, [False] * size, [False] * size
        for node in range(size):
            above = self.parent[node]
            aside[node] = bool(self.kind[node]) or (node > 0 and aside[above])
            silent[node] = self.tag[node] == "a" or self.kind[node] == "comments" or (node > 0 and silent[above])
            marked[node] = self.tag[node] in ("article", "main") or (node > 0 and marked[above])
        plain, outside = [0] * size, 0
        for node, _, raw in self.texts:
            if not silent[node]:
                length = len(raw) - raw.count(" ")
                plain[node] += length
                outside += length * (not aside[node])
        for node in range(size - 1, 0, -1):
            plain[self.parent[node]] += plain[node]
        articles = [node for node in range(size) if self.tag[node] == "article"]
        longest = max(articles, key=plain.__getitem__, default=0)
        mains = [node for node in range(size) if self.tag[node] == "main" and plain[node]]
        wrappers = set()
        for node in mains + [longest] * (plain[longest] > outside):
            while node > 0 and node not in wrappers:
                wrappers.add(node)
                node = self.parent[node]
        any_marked = any(marked)
        out = [False] * size
        for node in range(1, size):
            most = self.kind[node] == "name" and 2 * plain[node] > plain[0] and (marked[node] or not any_marked)
            out[node] = out[self.parent[node]] or (bool(self.kind[node]) and node not in wrappers and not most)
        return out


def densities(page: Page) -> list[float]:
    """Characters per tag of every node's subtree, adjusted for the characters and tags of its links.

    Boilerplate subtrees count only towards the page's share of link text.
    """
    size = len(page.tag)
    chars, tags, link_chars, link_tags = [0] * size, [1] * size, [0] * size, [0] * size
    in_link = [False] * size
    for node in range(size):
        in_link[node] = page.tag[node] == "a" or (node > 0 and in_link[page.parent[node]])
        link_tags[node] = int(in_link[node])
    all_chars = all_links = 1
    for node, _, raw in page.texts:
        length = len(raw) - raw.count(" ")
        all_chars += length
        all_links += length * in_link[node]
        chars[node] += length
        link_chars[node] += length * in_link[node]
    for node in range(size - 1, 0, -1):
        above = page.parent[node]
        if not page.dropped[node]:
            for values in (chars, tags, link_chars, link_tags):
                values[above] += values[node]
    out = []
    for c, t, lc, lt in zip(chars, tags, link_chars, link_tags, strict=True):
        base = log(c / max(1, c - lc) * lc + all_links / all_chars * c + e)
        out.append(c / t * log(1 + c / max(1, lc) * t / max(1, lt)) / log(1 + base) if c else 0.0)
    return out


def main_text(html: str | None) -> str:
    """The article of a page, one line per block.

    The subtree whose children have the largest sum of densities is the centre
    of the article, and all of the article, main or content element around it
    belongs to the text.  The smallest density on the path from the centre up to
    the body is the threshold: every other subtree at least as dense belongs to
    the article too.  Menus, headers, footers, notices, adverts, forms, scripts and reader
    comments, known by element or by class, id and role, are never part of it,
    unless such an element is a wrapper that holds the article itself.
    A null or empty page, or one without text, gives an empty string.
    """
    page = Page(html or "")
    dense, size = densities(page), len(page.tag)
    sums = [0.0] * size
    for node in range(1, size):
        if not page.dropped[node]:
            sums[page.parent[node]] += dense[node]
    for node, _, raw in page.texts:  # text that stands directly in a node counts as one child
        if not page.dropped[node] and not sums[node] and not raw.isspace():
            sums[node] = dense[node] / 2
    centre = max(range(size), key=sums.__getitem__)
    threshold, node = dense[centre], centre
    while node > 0:
        node = page.parent[node]
        threshold = min(threshold, dense[node])
    node = centre = page.container(centre)
    path = {centre}
    while node > 0:
        node = page.parent[node]
        path.add(node)
    taken = [False] * size
    for node in range(size):
        above = page.parent[node]
        inside = node > 0 and taken[above]
        taken[node] = not page.dropped[node] and (
            inside or node == centre or (node not in path and dense[node] >= threshold and above in path)
        )
    blocks: dict[int, list[str]] = {}
    for node, block, raw in page.texts:
        if taken[node] or (node in path and not page.dropped[node]):
            blocks.setdefault(block, []).append(unescape(raw))
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    Every page is parsed whole; repeated rows stay and other columns are
    ignored.  See :func:`main_text` for what counts as text.
    """
    schema = T.StructType([
        pages.schema[id_col], pages.schema[url_col],
        T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType()),
    ])

    def run(batches: Batches) -> Batches:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = [main_text(html) for html in batch.column(html_col).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), batch.column(url_col), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())],
                schema.names,
            )

    return map_batches(pages.select(id_col, url_col, html_col), run, schema)
