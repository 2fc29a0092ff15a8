"""Quality rules that measure how much of a text repeats itself.

A text is rejected when too many of its characters lie inside word n-grams,
or whole lines, that occur more than once in it. Several lengths of n-gram
are measured with one rolling hash: the hash of n + 1 words is made from that
of n words, for all positions at once.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.texts import BLANKS, each_text, free_name

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Largest share of words in repeated three-word windows.
MAX_REPEATED_WORDS = 0.5
#: Largest share of a text's word characters in repeated n-grams, by n: longer ones seldom repeat by chance, so fewer are allowed.
MAX_NGRAM_CHARS = {5: 0.50, 7: 0.40, 10: 0.30}
#: Largest share of a text's word characters in lines equal to an earlier line.
MAX_LINE_CHARS = 0.30

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "dup_line_share double, dup_ngram_shares map<int,double>, base_failed boolean, kept boolean")


def repeated_words(words: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each n in ``lengths``: which words lie in an n-word window that occurs twice or more.

    ``words`` holds a 64-bit hash of each word.
    """
    values = words.view(np.uint64)
    rolling, found = values, {}
    for n in range(1, max(lengths) + 1):
        if n > 1:
            rolling = rolling[:-1] * np.uint64(0x94D049BB133111EB) + values[n - 1:]
        if n not in lengths:
            continue
        inside = np.zeros(len(words), dtype=bool)
        ordered = np.sort(rolling)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            starts = np.flatnonzero(np.isin(rolling, twice))
            edges[starts] += 1
            edges[starts + n] -= 1
            inside = np.cumsum(edges[:-1]) > 0
        found[n] = inside
    return found


def repetition(text: str) -> tuple:
    """The measures of one text, in the order of ``SCHEMA``."""
    words = WORD.findall(text)
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    chars = np.fromiter(map(len, words), np.int64, len(words))
    total = int(chars.sum())
    seen: set[str] = set()
    dup_lines = dup_line_chars = 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
            dup_line_chars += len(line) - sum(map(line.count, BLANKS))
        elif line.strip(BLANKS):
            seen.add(line)
    inside = repeated_words(hashes, [3, *MAX_NGRAM_CHARS]) if len(words) else {}
    repeat_words = int(inside[3].sum()) if inside else 0
    shares = {n: float(chars[inside[n]].sum()) / total if total else 0.0 for n in MAX_NGRAM_CHARS}
    line_share = dup_line_chars / total if total else 0.0
    base_failed = len(words) < MIN_WORDS or repeat_words > MAX_REPEATED_WORDS * len(words)
    kept = not base_failed and line_share <= MAX_LINE_CHARS and all(shares[n] <= m for n, m in MAX_NGRAM_CHARS.items())
    return (len(words), total, sum(map(text.count, SYMBOLS)), dup_lines, repeat_words, line_share,
            list(shares.items()), base_failed, kept)


def with_repetition(docs: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """``docs`` with a struct column ``into``: the measures and the verdict ``kept``.

    A null text counts as an empty one, which has no words and fails. Every
    row is judged by itself: repeated rows get equal results, and other
    columns, null or not, don't matter. A column already named ``into`` is
    replaced.
    """
    return docs.withColumn(into, each_text(repetition, SCHEMA)(F.col(text)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with their columns as they were."""
    judged = free_name(docs, "repetition")
    return with_repetition(docs, into=judged).filter(F.col(judged)["kept"]).drop(judged)
