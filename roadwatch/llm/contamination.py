"""Finds passages of benchmark items in training texts, and removes them.

The items' word sequences go into a suffix automaton, which recognises every
substring of every item. A text streams through it word by word while the
length of the longest match that ends at the current word is tracked: where it
reaches the window length, benchmark words stand there.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.texts import each_text, free_name, written

WINDOW = 10
#: A text with a larger share of benchmark words is dropped whole.
MAX_COVERAGE = 0.3
#: Characters of benchmark text in one automaton, which takes about a hundred times as many bytes of memory.
BLOCK_CHARS = 1_000_000

#: Words are runs of digits, letters and all characters beyond ASCII; this maps A-Z to a-z and the rest to blanks.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str) -> list[bytes]:
    return text.encode().translate(_BYTES).split()


class Automaton:
    """A generalised suffix automaton over the words of ``items`` (pairs of id and text)."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        texts = [(item, words(text)) for item, text in items]
        for _, text in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
        #: By state: the items with a window (or, if shorter, a whole text) that ends in it, as {length: items}.
        self.ends: dict[int, dict[int, set[str]]] = {}
        for item, text in texts:
            state, size = 0, min(window, len(text))
            for n, word in enumerate(text, 1):
                state = self.next[state][word]
                if size <= n:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.ends.setdefault(state, {}).setdefault(size, set()).add(item)
        #: By state: the nearest state, itself or up its suffix links, that has ends; else 0.
        self.near = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.near[state] = state if state in self.ends else self.near[self.link[state]]

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        """The shorter strings of state ``known`` get a state of their own."""
        part = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = part
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def search(self, text: str) -> tuple[int, list[tuple[int, int]], list[str]]:
        """The number of words, the word spans that belong to items, and those items."""
        following, link, length, near, ends = self.next, self.link, self.length, self.near, self.ends
        state = matched = 0
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        tokens = words(text)
        for n, word in enumerate(tokens, 1):
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = following[state].get(word)
            if to is None:
                continue
            state = to
            matched += 1
            found = near[state]
            while found:
                for size, owners in ends[found].items():
                    if size <= matched:
                        items |= owners
                        if spans and n - size <= spans[-1][1]:
                            start = min(spans.pop()[0], n - size)
                            while spans and start <= spans[-1][1]:
                                start = min(spans.pop()[0], start)
                            spans.append((start, n))
                        else:
                            spans.append((n - size, n))
                found = near[link[found]]
        return len(tokens), spans, sorted(items)


SPANS = "array<struct<start:int,end:int>>"


def with_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                 into: str = "matches", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, the ``spans`` of words that occur in ``benchmark``, its ``items``.

    A match is ``window`` consecutive words of an item (``item_id``,
    ``text``), or all words of a shorter one. Null and empty texts have no
    words and match nothing; an item without an id counts as ``""``. The
    benchmark is searched in blocks of about ``block_chars`` characters, one
    after the other, so it may be of any size. A column already named
    ``into`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").dropna()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_chars))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    schema = f"n_words int, spans {SPANS}, items array<string>"
    for b in range(blocks):
        automaton = spark.sparkContext.broadcast(Automaton([tuple(r) for r in items.filter(block == b).collect()], window))
        search = each_text(lambda t, automaton=automaton: automaton.value.search(t), schema)
        if b == 0:
            docs = docs.withColumn(into, search(F.col(text)))
            continue
        more = free_name(docs, "more")  # written, so that a task holds one automaton at a time
        docs = written(docs, "matches").withColumn(more, search(F.col(text)))
        docs = docs.withColumn(into, F.struct(
            F.col(into)["n_words"].alias("n_words"),
            joined_spans(F.concat(F.col(into)["spans"], F.col(more)["spans"])).alias("spans"),
            F.array_sort(F.array_union(F.col(into)["items"], F.col(more)["items"])).alias("items"))).drop(more)
    return docs


def joined_spans(spans):
    """Spans in order, those that overlap or touch made one."""
    empty = F.array().cast(SPANS)

    def add(done, span):
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joins = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"])
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def hit_words(spans):
    """The number of words in ``spans``, which don't overlap."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, done = [], 0
    for start, end in spans:
        kept.append(text[done:places[start][0]])
        done = places[end - 1][1]
    return "".join(kept) + text[done:]


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages, with the same columns.

    Matching spans are cut out of a text and ``n_chars``, if there is such a
    column, follows; a text of which they make up more than ``max_coverage``
    goes whole. Other rows stay as they are, null texts included.
    """
    found = free_name(docs, "matches")
    searched = with_matches(docs, benchmark, window, into=found)
    spans = F.col(found)["spans"]
    kept = searched.filter(hit_words(spans) <= max_coverage * F.col(found)["n_words"])

    @F.udf("string")
    def without(text, spans):
        return cut(text, spans) if spans else text

    kept = kept.withColumn("text", F.when(F.size(spans) > 0, without("text", spans)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
                               .otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)
