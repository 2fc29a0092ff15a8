"""Ranks documents for many queries at once by the words they share.

The documents are indexed in segments: for each word of the queries, which
documents of the segment have it and how often. A query's rare words have
short lists; these are summed up first, into one score so far for each
document that they name. Frequent words have long lists, which are read
together with these sums in order of documents: blocks and documents that
can't come among the best, even with the highest values of all long lists,
are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.texts import written

TOP = 20
#: Characters of queries that are answered in one pass over the documents.
BLOCK_CHARS = 4_000_000
#: Pairs of document and word in one segment of the index, at most (and those of one more document).
SEGMENT = 2_000_000
#: Documents in one block of a segment.
BLOCK = 1024
#: Lists are short as long as they have together at most this share of the segment's documents.
SHORT = 0.25
#: Bytes of a text that are split into words at a time.
PIECE = 1 << 20

#: Words are runs of digits, letters and all characters beyond ASCII; this maps A-Z to a-z and the rest to blanks.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words(text: str) -> Iterator[list[bytes]]:
    data, at = text.encode().translate(_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def segment(ids: list[int], lengths: list[int], found: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, np.ndarray]:
    """The inverted lists of some documents, which are numbered by ascending id; ``places`` of one word are those before its ``ends``."""
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    terms = np.concatenate([found[i][0] for i in order])
    counts = np.concatenate([found[i][1] for i in order])
    places = np.repeat(np.arange(len(ids)), [len(found[i][0]) for i in order])
    by_term = np.argsort(terms, kind="stable")
    terms, first = np.unique(terms[by_term], return_index=True)
    return {"ids": np.array(ids, np.int64)[order], "lengths": np.array(lengths, np.int64)[order], "terms": terms.astype(np.int32),
            "ends": np.append(first[1:], len(places)).astype(np.int32), "places": places[by_term].astype(np.int32),
            "counts": counts[by_term].astype(np.int32)}


LISTS = {"ids": pa.int64(), "lengths": pa.int64(), "terms": pa.int32(), "ends": pa.int32(), "places": pa.int32(), "counts": pa.int32()}
SEGMENT_SCHEMA = ("n_docs long, n_words long, ids array<long>, lengths array<long>, terms array<int>, ends array<int>,"
                  " places array<int>, counts array<int>")


def index_documents(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Segments of the documents (``doc_id``, ``text``) over the words in ``numbers``."""
    ids, lengths, found = [], [], []
    size = n_docs = n_words = 0

    def row() -> pa.RecordBatch:
        lists = segment(ids, lengths, found) if ids else {name: np.empty(0) for name in LISTS}
        columns = [pa.array([n_docs], pa.int64()), pa.array([n_words], pa.int64())]
        columns += [pa.ListArray.from_arrays(pa.array([0, len(lists[n])], pa.int32()), pa.array(lists[n], kind)) for n, kind in LISTS.items()]
        return pa.RecordBatch.from_arrays(columns, ["n_docs", "n_words", *LISTS])

    for batch in batches:
        for doc, text in zip(*batch.columns):
            length, known = 0, []
            for some in words(text.as_py() or ""):
                length += len(some)
                numbered = np.fromiter(map(numbers.get, some, repeat(-1)), np.int32, len(some))
                known.append(numbered[numbered >= 0])
            n_docs, n_words = n_docs + (length > 0), n_words + length
            terms, counts = np.unique(np.concatenate(known), return_counts=True) if known else ((), ())
            if len(terms):
                ids.append(doc.as_py())
                lengths.append(length)
                found.append((terms, counts))
                size += len(terms)
            if size >= SEGMENT:
                yield row()
                ids, lengths, found = [], [], []
                size = n_docs = n_words = 0
    yield row()


class Segment:
    """A segment of the index with each document's value for each word, and the highest value in each block of documents."""

    def __init__(self, lists: dict[str, np.ndarray], weights: np.ndarray, n_docs: int, n_words: int):
        self.ids, self.terms, self.places = lists["ids"], lists["terms"], lists["places"]
        norm = np.array([75 + 25 * n * n_docs // n_words for n in lists["lengths"].tolist()], np.int64)
        starts = np.append(0, lists["ends"])
        counts = lists["counts"].astype(np.int64)
        self.values = 1_000_000_000 * counts // (1000 * counts + 12 * norm[self.places])
        self.values *= np.repeat(weights[self.terms], np.diff(starts))
        self.starts = starts
        self.blocks = -(-len(self.ids) // BLOCK)
        self._by_block: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def by_block(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each block begins in the list of ``term``, and the highest value in it."""
        if term not in self._by_block:
            start, end = self.starts[term:term + 2]
            bounds = start + np.searchsorted(self.places[start:end], np.arange(self.blocks + 1) * BLOCK)
            highest = np.zeros(self.blocks, np.int64)
            full = np.flatnonzero(np.diff(bounds))
            highest[full] = np.maximum.reduceat(self.values[:end], bounds[:-1][full])
            self._by_block[term] = bounds, highest
        return self._by_block[term]

    def summed(self, short: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """The documents in the lists of ``short`` (word and its count in the query), and their sums."""
        parts = [slice(*self.starts[term:term + 2]) for term, _ in short]
        if not parts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        places = np.concatenate([self.places[p] for p in parts])
        values = np.concatenate([self.values[p] * times for p, (_, times) in zip(parts, short)])
        order = np.argsort(places, kind="stable")
        places, first = np.unique(places[order], return_index=True)
        return places, np.add.reduceat(values[order], first)

    def best(self, query: list[tuple[int, int]], top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best documents for ``query`` (words and their counts) with their scores; of equal ones, those with smaller ids."""
        numbers = np.searchsorted(self.terms, [term for term, _ in query])
        lists = [(int(i), times) for i, (term, times) in zip(numbers, query) if i < len(self.terms) and self.terms[i] == term]
        lists.sort(key=lambda item: self.starts[item[0] + 1] - self.starts[item[0]])
        sizes = np.cumsum([self.starts[i + 1] - self.starts[i] for i, _ in lists])
        few = int(np.searchsorted(sizes, SHORT * len(self.ids), "right"))
        places, sums = self.summed(lists[:few])
        bounds = np.searchsorted(places, np.arange(self.blocks + 1) * BLOCK)
        rest = [(*self.by_block(term), times) for term, times in lists[few:]]
        reach = sum((highest * times for _, highest, times in rest), np.zeros(self.blocks, np.int64))
        best, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 0
        for block in range(self.blocks):
            start, end, more = *bounds[block:block + 2], reach[block]
            near = places[start:end], sums[start:end]
            if more > least:  # the long lists alone may be enough: each document of the block counts
                docs = np.arange(block * BLOCK, min((block + 1) * BLOCK, len(self.ids)))
                totals = np.zeros(len(docs), np.int64)
                totals[near[0] - docs[0]] = near[1]
            else:
                hopeful = near[1] + more > least
                docs, totals = near[0][hopeful], near[1][hopeful]
            for begins, highest, times in rest:
                if not len(docs):
                    break
                part = slice(*begins[block:block + 2])
                if part.start < part.stop:
                    at = np.minimum(np.searchsorted(self.places[part], docs), part.stop - part.start - 1)
                    totals = totals + np.where(self.places[part][at] == docs, self.values[part][at] * times, 0)
                more = more - highest[block] * times
                hopeful = totals + more > least
                docs, totals = docs[hopeful], totals[hopeful]
            if len(docs):
                best, scores = np.append(best, docs), np.append(scores, totals)
                order = np.lexsort((best, -scores))[:top]
                best, scores = best[order], scores[order]
                least = scores[-1] if len(best) == top else 0
        return self.ids[best], scores


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``top`` best ``docs`` (``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``): ``rank``, ``doc_id`` and ``score``.

    A word counts the more, the fewer documents have it, and with each further
    use in a document a little less, the more so in short documents (BM25 in
    whole numbers). Only documents with a score above 0 are returned; of equal
    scores, the smaller ``doc_id`` comes first. Null and empty texts have no
    words. Documents without an id are left out; rows with the same id are
    documents of their own. Of queries with the same id, the one with the
    largest text counts. Queries are answered in blocks of about
    ``block_chars`` characters, one pass over the documents for each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    items = queries.groupBy(F.col("item_id").cast("string").alias("item_id")).agg(F.max("text").alias("text")).dropna(subset="text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_chars))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for b in range(blocks):
        here = [(r.item_id, Counter(w for some in words(r.text) for w in some)) for r in items.filter(block == b).collect()]
        more = _best_of_segments(spark, docs, here, top)
        found = more if found is None else found.union(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _best_of_segments(spark, docs: DataFrame, items: list[tuple[str, Counter]], top: int) -> DataFrame:
    """The best documents of each segment for each of ``items``."""
    numbers = {word: i for i, word in enumerate(sorted({w for _, counts in items for w in counts}))}
    known = spark.sparkContext.broadcast(numbers)
    index = written(docs.mapInArrow(lambda batches: index_documents(batches, known.value), SEGMENT_SCHEMA), "search-index")
    n_docs, n_words = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    sizes = F.transform("ends", lambda end, i: end - F.when(i > 0, F.get("ends", i - 1)).otherwise(0))
    holders = (index.select(F.explode(F.arrays_zip("terms", sizes.alias("sizes"))).alias("t"))
               .groupBy("t.terms").agg(F.sum("t.sizes").alias("docs")).collect())
    weights = np.zeros(len(numbers), np.int64)
    for term, holding in holders:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    wanted = [(item, [(numbers[w], times) for w, times in counts.items() if weights[numbers[w]]]) for item, counts in items]
    shared = spark.sparkContext.broadcast((wanted, weights))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                lists = {name: batch.column(name)[i].values.to_numpy() for name in LISTS}
                if not len(lists["ids"]):
                    continue
                here = Segment(lists, weights, n_docs, n_words)
                for item, query in wanted:
                    ids, scores = here.best(query, top)
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.string()), pa.array(ids), pa.array(scores)],
                                                     ["item_id", "doc_id", "score"])

    return index.select(*LISTS).mapInArrow(answer, "item_id string, doc_id long, score long")
