"""Rearranges texts so that a model learns to fill in their middle.

A text is cut at two places between words into prefix, middle and suffix, and
the middle moves to the end. The places are drawn as numbers of words; an
indexable skip list leads from these to the characters: each node of its
express lanes knows how many words and how many characters it passes over.
"""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Percentage of texts that are rearranged, and of these, the share in which the suffix comes first.
PERCENT = 50
SUFFIX_FIRST = 80
SEED = 42
#: Nodes of one lane that a node of the next lane passes over.
STRIDE = 16

#: A word with the blanks before it, or the blanks at the end of a text.
_UNIT = re.compile(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


class SkipList:
    """The units of a text, given by their lengths, under lanes that pass over ever more of them."""

    def __init__(self, lengths: np.ndarray):
        lane = np.ones(len(lengths), np.int64), lengths.astype(np.int64)
        self.lanes = [lane]
        while len(lane[0]) > STRIDE:
            starts = np.arange(0, len(lane[0]), STRIDE)
            lane = np.add.reduceat(lane[0], starts), np.add.reduceat(lane[1], starts)
            self.lanes.append(lane)

    def characters(self, units: int) -> int:
        """The number of characters in the first ``units`` units."""
        node = passed = 0
        for widths, lengths in reversed(self.lanes):
            node *= STRIDE
            while node < len(widths) and widths[node] <= units:
                units -= int(widths[node])
                passed += int(lengths[node])
                node += 1
        return passed


def rearranged(key: str, text: str, percent: int = PERCENT, suffix_first: int = SUFFIX_FIRST,
               seed: int = SEED) -> tuple[int, str, str, int | None, int | None]:
    """The number of units, the form, the new text, and the characters in prefix and middle."""
    lengths = np.fromiter((len(u) for u in _UNIT.findall(text)), np.int64)
    n, digest = len(lengths), sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in MARKS) or chosen % 100 >= percent:
        return n, "plain", text, None, None
    units = SkipList(lengths)
    start, end = (units.characters(cut) for cut in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    p, s, m = MARKS
    if order % 100 < suffix_first:
        return n, "spm", f"{s}{suffix}{p}{prefix}{m}{middle}", start, end - start
    return n, "psm", f"{p}{prefix}{s}{suffix}{m}{middle}", start, end - start


def fill_in_middle(docs: DataFrame, percent: int = PERCENT, suffix_first: int = SUFFIX_FIRST, seed: int = SEED,
                   into: str = "infilling") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n`` units, ``form``, the new ``text``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text as it was, which is so for empty texts, for those that
    contain one of the ``MARKS``, and for all but ``percent`` of the others.
    The draw depends on ``doc_id`` and ``seed`` alone, so that rows with the
    same id are cut after the same share of words. Null texts and ids count
    as empty. A column already named ``into`` is replaced.
    """
    kind = pa.struct([("n", pa.int64()), ("form", pa.string()), ("text", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])

    def rearrange(keys: pa.Array, texts: pa.Array) -> pa.Array:
        rows = (rearranged(k.as_py() or "", t.as_py() or "", percent, suffix_first, seed) for k, t in zip(keys, texts))
        return pa.array([dict(zip(kind.names, row)) for row in rows], type=kind)

    schema = "n long, form string, text string, prefix_chars long, middle_chars long"
    return docs.withColumn(into, F.arrow_udf(rearrange, schema).asNondeterministic()(F.col("doc_id").cast("string"), "text"))


def restored(text: Column, form: Column) -> Column:
    """The original of a ``text`` that was rearranged into ``form``."""
    parts = F.split(text, "|".join(re.escape(mark) for mark in MARKS))
    part = lambda i: F.get(parts, F.lit(i))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(text))
