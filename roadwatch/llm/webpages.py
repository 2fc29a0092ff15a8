"""Takes the main text out of web pages, without what the site puts around it.

What a site repeats on its pages, such as menus, notices and footers, is found
by counting: every element of a page is hashed with all that it holds, and an
element that many different pages of one host have belongs to the site's
template and goes. Elements that say what they are (``nav``, ``aside``,
``class="comments"``) go without being counted, as many hosts have only a few pages.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from roadwatch.llm.texts import free_name, written

#: An element found on this many different pages of a host belongs to the template.
MIN_PAGES = 5

#: Elements within a line of text; all others begin and end a block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math nobr output
    q rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: What stands in these is no markup, up to their end tag.
RAW = set("script style title textarea iframe noembed noframes xmp".split())
#: Never part of a page's text.
UNSEEN = set("""audio button canvas dialog embed head iframe input noembed noframes noscript object script select style svg
    template textarea title video""".split())
#: Parts around the article; a ``header`` is one only outside it.
AROUND = set("aside footer form menu nav".split())
#: Words in class names and ids of such parts.
NAMES = set("""ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion
    related share sharing sidebar social sponsor sponsored subscribe""".split())
#: With one of these, a class name speaks of the page's layout: ``has-sidebar``.
LAYOUT = set("has no with without is".split())
ROLES = set("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: In an article, only these can belong to the template: its paragraphs are the author's, also where they recur.
BOXES = set("aside div footer form header nav section".split())
#: Elements that end where the next of their kind begins.
SINGLE = set("dd dt li option p td th tr".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
_RAW_END = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in RAW}
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?![^\s/=>])""", re.I)


def is_around(attributes: str) -> bool:
    """Whether an element's attributes tell that it isn't part of the article."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
            return True
        if name in ("class", "id"):
            for label in value.split():
                words = set(re.split(r"[-_]+", label))
                if words & NAMES and not words & LAYOUT:
                    return True
    return False


class Page:
    """A page's elements in order, the first one standing for the page itself.

    ``parts`` has what each element holds: texts, and the numbers of the elements in it.
    """

    def __init__(self, source: str):
        self.tags, self.parents, self.around, self.parts = ["html"], [-1], [False], [[]]
        self._open, self._count = [0], {}
        at = 0
        while token := _TOKEN.search(source, at):
            self._text(source[at:token.start()])
            at = token.end()
            if not token[2] or source[at - 1] != ">":
                continue
            tag = token[2].lower()
            if token[1]:
                if self._count.get(tag):
                    while self._close() != tag:
                        pass
            elif tag not in ("html", "body"):
                self._start(tag, token[3])
                if tag in RAW:
                    end = _RAW_END[tag].search(source, at)
                    self._text(source[at:end.start() if end else len(source)])
                    at = end.start() if end else len(source)
        self._text(source[at:])
        self._choose_root()

    def _text(self, text: str) -> None:
        if text:
            self.parts[self._open[-1]].append(html.unescape(text))

    def _close(self) -> str:
        tag = self.tags[self._open.pop()]
        self._count[tag] -= 1
        return tag

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE and (self._count.get("p") or tag in SINGLE and self._count.get(tag)):
            for above in reversed(self._open):
                if self.tags[above] in ("p", tag) and self.tags[above] in SINGLE:
                    while self._open[-1] >= above:
                        self._close()
                    break
                if self.tags[above] not in INLINE:
                    break
        number, parent = len(self.tags), self._open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.around.append(tag in AROUND or bool(attributes) and is_around(attributes))
        self.parts.append([])
        self.parts[parent].append(number)
        if tag not in EMPTY:
            self._open.append(number)
            self._count[tag] = self._count.get(tag, 0) + 1

    def _choose_root(self) -> None:
        """``root``: the article, else the main part, else the whole page; of several the one with most text."""
        n = len(self.tags)
        size = [0 if self.tags[i] in UNSEEN else sum(len(p) for p in self.parts[i] if isinstance(p, str)) for i in range(n)]
        for i in range(n - 1, 0, -1):
            size[self.parents[i]] += size[i]
        self.size, outside = size, [False] * n
        for i in range(1, n):
            outside[i] = outside[self.parents[i]] or self.around[i] and self.tags[i] != "form"
        kinds = [[i for i in range(n) if self.tags[i] == tag and not self.around[i]] for tag in ("article", "main")]
        found = next(filter(None, [[i for i in kind if not outside[i]] for kind in kinds] + kinds), [0])
        self.root = max(found, key=lambda i: (size[i], -i))
        self.in_root = [False] * n
        for i in range(self.root, n):
            self.in_root[i] = i == self.root or self.parents[i] >= 0 and self.in_root[self.parents[i]]
        self.above = set()
        above = self.root
        while above >= 0:
            self.above.add(above)
            above = self.parents[above]

    def hashes(self) -> list[int | None]:
        """By element, a hash of all that it holds, attributes aside; None if it has no text or can't belong to a template."""
        found: list[int | None] = [None] * len(self.tags)
        inner = [0] * len(self.tags)
        for i in range(len(self.tags) - 1, 0, -1):
            parts = [p if isinstance(p, str) else f"<{inner[p]}>" for p in self.parts[i]]
            inner[i] = xxh3_64_intdigest(f"{self.tags[i]} {' '.join(''.join(parts).split())}")
            apart = self.tags[i] in BOXES if self.root and self.in_root[i] else self.tags[i] not in INLINE | UNSEEN
            if apart and self.size[i] and i not in self.above:
                found[i] = inner[i] - 2 ** 63
        return found

    def topic(self) -> int:
        """A hash of the page's title and first heading, or of all its text if it has neither."""
        heads = [next((i for i, tag in enumerate(self.tags) if tag == name), None) for name in ("title", "h1")]
        texts = [" ".join(self.text(i, frozenset(), True).split()) for i in heads if i is not None]
        return xxh3_64_intdigest("\n".join(texts) if any(texts) else self.text(0, frozenset(), True)) - 2 ** 63

    def text(self, root: int, template: frozenset[int], whole: bool = False) -> str:
        """The text in ``root``, one line for each block; with ``whole``, also of parts around the article."""
        hashes = self.hashes() if template else None
        blocks, line = [], []

        def end_block() -> None:
            if words := "".join(line).split():
                blocks.append(" ".join(words))
            line.clear()

        steps = [(root, iter(self.parts[root]))]
        while steps:
            element, parts = steps[-1]
            part = next(parts, None)
            if isinstance(part, str):
                line.append(part)
            elif part is None:
                steps.pop()
                if self.tags[element] not in INLINE:
                    end_block()
            elif self.tags[part] == "br":
                line.append(" ")
            else:
                if self.tags[part] not in INLINE | UNSEEN:
                    end_block()
                if self.tags[part] in UNSEEN or not whole and self._goes(part, root) or hashes and hashes[part] in template:
                    continue
                steps.append((part, iter(self.parts[part])))
        return "\n".join(blocks)

    def _goes(self, element: int, root: int) -> bool:
        if self.tags[element] == "form" and not root:  # some sites put the whole page into one
            return 2 * self.size[element] <= self.size[0]
        return self.around[element] or self.tags[element] == "header" and not root


def outlines(pages: pa.Array) -> pa.Array:
    """For each page, its topic and the elements that may belong to its site's template."""
    def outline(source: str | None) -> tuple[int, list[int]]:
        page = Page(source or "")
        return page.topic(), list({h for h in page.hashes() if h is not None})

    return pa.array([outline(p.as_py()) for p in pages], type=pa.struct([("topic", pa.int64()), ("elements", pa.list_(pa.int64()))]))


def main_texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    def text(source: str | None, template: list[int] | None) -> str:
        page = Page(source or "")
        return page.text(page.root, frozenset(template or ()))

    return pa.array([text(p.as_py(), t.as_py()) for p, t in zip(pages, templates)], type=pa.string())


def with_main_text(pages: DataFrame, min_pages: int = MIN_PAGES, into: str = "text") -> DataFrame:
    """``pages`` (``url``, ``html``) with a column ``into``: the article's text, one line for each block.

    Character references are decoded and runs of white space become one space.
    An element goes if ``min_pages`` pages of its host with different titles
    or headings have it, whatever its attributes; within an ``article`` or
    ``main`` element only boxes such as ``div`` do, so that no paragraph is
    lost because it is quoted often. A null or empty page gives an empty text.
    Pages without a host are only rid of parts that are marked as such. All
    rows stay, repeated ones too. A column already named ``into`` is replaced.
    """
    host = F.lower(F.regexp_extract("url", r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1))
    key = F.xxhash64("url", "html")
    outline = F.arrow_udf(outlines, "topic long, elements array<long>").asNondeterministic()
    known = written(pages.select(key.alias("page"), host.alias("host"), outline("html").alias("o"))
                    .filter("host != ''").select("page", "host", "o.*"), "page-outlines")
    each = known.select("page", "host", "topic", F.explode("elements").alias("element"))
    template = written(each.groupBy("host", "element", "topic").agg(F.lit(1)).groupBy("host", "element").count()
                       .filter(F.col("count") >= min_pages).select("host", "element"), "site-templates")
    page, found = free_name(pages, "page"), free_name(pages, "template")
    parts = written(each.join(template, ["host", "element"]).groupBy(F.col("page").alias(page))
                    .agg(F.collect_set("element").alias(found)), "page-templates")
    joined = pages.withColumn(page, key).join(parts, page, "left")
    text = F.arrow_udf(main_texts, "string").asNondeterministic()("html", found)
    return joined.withColumn(into, text).select(*(c for c in pages.columns if c.lower() != into.lower()), into)
