"""Scores texts with an n-gram language model mixed by deleted interpolation.

All pairs of neighbouring words are counted over the whole corpus, in a table
that grows with it. The chance of a word is mixed from its share after the word
before it, its share of all words, and equal chances; the weights depend on how
often the word before was seen, and expectation-maximisation learns them on
documents that were kept apart. The most frequent words have an identity of
their own in pairs. All others are one class there, and each has its own share
of that class. A count of all words gives a plain score by single words besides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from roadwatch.llm.texts import free_name, written

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END = b"\n"
#: Folds of 7: one is scored only, one teaches the mixture weights, the others fill the estimates.
FOLDS, SCORED, WEIGHTS = 7, 2, 3
#: A pair is one number: the number of the word before it, then that of the word, in as many bits. Rarer words are number 0.
BITS = 20
#: Words with a number, and pairs, whose counts every task gets; the rest, however many, are joined.
HEAD_WORDS, HEAD_PAIRS = (1 << BITS) - 1, 1 << 22
#: Pairs, and distinct words, after which a task hands on its counts; words scored at a time.
FLUSH_PAIRS, FLUSH_WORDS, SCORED_WORDS = 4_000_000, 1_000_000, 1_000_000


def tokens(text: str) -> list[bytes]:
    return [*text.encode().translate(_LOWER).split(), END]


def hashed(found) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found)).view(np.int64)


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether each is there."""
    at = np.zeros(len(wanted), np.int64)
    if not len(keys):
        return at, np.zeros(len(wanted), bool)
    order = np.argsort(wanted)  # searched in order, neighbours in ``keys`` are still in the processor's cache
    at[order] = np.minimum(np.searchsorted(keys, wanted[order]), len(keys) - 1)
    return at, keys[at] == wanted


def pairs(at: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Each word of some texts with the one before it, by their places among the numbered words.

    A text begins after an end, which is also the last word of the text before it.
    """
    numbers = np.where(there, at + 1, 0)
    return np.roll(numbers, 1) << BITS | numbers


@dataclass
class Estimates:
    """``n``: occurrences by word number. A word is as often before another as it occurs, as ends stand before texts."""

    n: np.ndarray

    def __post_init__(self):
        self.share = self.n / max(self.n.sum(), 1)
        self.bucket = np.ceil(np.log2(self.n + 1)).astype(np.uint8)  # how often a word was seen, in binary digits

    def of(self, pairs: np.ndarray, seen: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The share of each pair, ``seen`` so often, after its first word, and that of its second word among all."""
        before, single = self.n[pairs >> BITS], self.share[pairs & (1 << BITS) - 1]
        return np.where(before > 0, seen / np.maximum(before, 1), single), single



@dataclass
class Mixture:
    """The mixed chances, as three factors for each first word: of a pair's count, of the second word's share, and of one."""

    factors: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, estimates: Estimates, weights: np.ndarray) -> Mixture:
        w, n = weights[estimates.bucket], estimates.n
        factors = [np.where(n > 0, w[:, 0] / np.maximum(n, 1), 0), w[:, 1] + np.where(n > 0, 0, w[:, 0]), w[:, 2] / len(n)]
        return cls(np.stack(factors, axis=1).astype(np.float32), estimates.share.astype(np.float32))

    def logs(self, pairs: np.ndarray, seen: np.ndarray | int) -> np.ndarray:
        """log10 of the chance of the second word in each pair, ``seen`` so often."""
        f = self.factors[pairs >> BITS]
        return np.log10(f[:, 0] * seen + f[:, 1] * self.share[pairs & (1 << BITS) - 1] + f[:, 2])


def learn_weights(chances: np.ndarray, where: np.ndarray, n: np.ndarray, steps: int = 30) -> np.ndarray:
    """Mixture weights by bucket: ``n`` words seen in bucket ``where`` have these ``chances``, one column for each estimate."""
    weights = np.full((64, chances.shape[1]), 1 / chances.shape[1])
    for _ in range(steps):
        parts = chances * weights[where]
        parts *= (n / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(where, p, 64) for p in parts.T], axis=1) + 1e-3  # a little for each, as a bucket may be new
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def count_words(batches):
    """Rows of (key, n): the hash of a word and its occurrences."""
    words: dict[bytes, int] = {}

    def rows():
        found = pa.record_batch([pa.array(hashed(words)), pa.array(words.values(), pa.int64())], names=["key", "n"])
        words.clear()
        return found

    for batch in batches:
        for text in batch["text"]:
            for w in tokens(text.as_py()):
                words[w] = words.get(w, 0) + 1
            if len(words) > FLUSH_WORDS:
                yield rows()
    yield rows()


def pair_counter(head):
    """Counts pairs as rows of (key, n, apart, scored): in training, of these in documents that teach the weights, in others."""

    def count(batches):
        kept: dict[int, list[np.ndarray]] = {}

        def rows():
            for fold, found in kept.items():
                keys, n = np.unique(pairs(*lookup(head.value, np.concatenate(found))), return_counts=True)
                columns = keys, n * (fold != SCORED), n * (fold == WEIGHTS), n * (fold == SCORED)
                yield pa.record_batch([pa.array(c) for c in columns], names=["key", "n", "apart", "scored"])
            kept.clear()

        size = 0
        for batch in batches:
            for text, fold in zip(batch["text"], batch["fold"].to_pylist()):
                found = hashed(tokens(text.as_py()))
                kept.setdefault(fold if fold in (SCORED, WEIGHTS) else 0, []).append(found)
                size += len(found)
                if size > FLUSH_PAIRS:
                    yield from rows()
                    size = 0
        yield from rows()

    return count


def split_frequent(counts: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The rows with the highest ``n``, ``most`` at the most, and all others."""
    level = F.floor(F.log2(F.col("n") + 1) * 64)
    lowest, total = 1 << 20, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # some thousand at the most
        total += row["count"]
        if total > most:
            break
        lowest = row["level"]
    return counts.filter(level >= lowest), counts.filter(level < lowest)


def learn(counts: DataFrame, size: int) -> Mixture:
    """Estimates from all pairs in training, mixed by weights that are learned on those set apart. ``size``: how many numbers words have."""
    found = counts.groupBy(F.col("key").bitwiseAND((1 << BITS) - 1).alias("word")).agg(F.sum("n").alias("n"), F.sum("apart").alias("apart")).toArrow()
    n, apart = np.zeros(size, np.int64), np.zeros(size, np.int64)
    n[found["word"].to_numpy()], apart[found["word"].to_numpy()] = found["n"].to_numpy(), found["apart"].to_numpy()
    shared = counts.sparkSession.sparkContext.broadcast(Estimates(n - apart))

    def rounded(key: pa.Array, seen: pa.Array) -> pa.Array:
        """Bucket and both chances, these to quarters of a binary digit, so that there are few different rows."""
        key = key.to_numpy()
        with np.errstate(divide="ignore"):
            after, single = (np.minimum(np.rint(-4 * np.log2(p)), 65535).astype(np.int64) for p in shared.value.of(key, seen.to_numpy()))
        return pa.array(shared.value.bucket[key >> BITS].astype(np.int64) << 32 | after << 16 | single)

    case = F.arrow_udf(rounded, "long")("key", F.col("n") - F.col("apart"))
    cases = counts.filter("apart > 0").select(case.alias("case"), "apart").groupBy("case").agg(F.sum("apart").alias("n")).toArrow()
    case = cases["case"].to_numpy()
    chances = np.stack([2.0 ** (-(case >> 16 & 65535) / 4), 2.0 ** (-(case & 65535) / 4), np.full(len(case), 1 / size)], axis=1)
    return Mixture.of(Estimates(n), learn_weights(chances, case >> 32, cases["n"].to_numpy()))


def score_texts(docs: DataFrame, into: str = "score") -> DataFrame:
    """``docs`` without ``text`` but with a struct column ``into``.

    ``held_out``: whether the document taught the model nothing, by its id;
    ``n_tokens`` and ``n_known``: its words and end, and those of them in
    training; ``train_tokens``: all tokens there; ``base``: log10 of the text's
    probability by single words, one added to every count; ``model``: by the
    mixed pairs. A null text is an empty one. Rows without an id are in
    training. Other columns are kept; one already named ``into`` is replaced.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).alias("text")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS, F.lit(0)).cast("int")
    texts = docs.select(text, fold.alias("fold"))
    counted = texts.filter(F.col("fold") != SCORED).select("text").mapInArrow(count_words, "key long, n long")
    words = written(counted.groupBy("key").agg(F.sum("n").alias("n")), "words")
    n_train, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head, rare = split_frequent(words, HEAD_WORDS)
    head = head.toArrow().sort_by("key")
    n = head["n"].to_numpy()

    numbered = spark.sparkContext.broadcast(head["key"].to_numpy())
    counted = texts.mapInArrow(pair_counter(numbered), "key long, n long, apart long, scored long")
    counts = written(counted.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("n", "apart", "scored"))), "pairs", codec="zstd")
    mixture = learn(counts, len(n) + 1)
    # A pair that occurs only once needs no look-up: the text that holds it knows whether that one place is in training.
    often, seldom = split_frequent(counts.filter("n > 0 AND n + scored > 1").select("key", "n"), HEAD_PAIRS)
    often = often.toArrow().sort_by("key")
    often_logs = mixture.logs(often["key"].to_numpy(), often["n"].to_numpy()).astype(np.float32)
    shared = spark.sparkContext.broadcast((mixture, np.log10(n + 1), often["key"].to_numpy(), often_logs))

    def score_some(hashes: list[np.ndarray], seen: list[int]) -> pa.StructArray:
        """Sums over what each text has of frequent words and pairs, as if its other pairs occurred only there; then what is to be joined."""
        mixture, logs, frequent, frequent_logs = shared.value
        sizes = np.array([len(h) for h in hashes])
        of, hashes = np.repeat(np.arange(len(sizes)), sizes), np.concatenate(hashes)
        at, known = lookup(numbered.value, hashes)
        found = pairs(at, known)
        where, there = lookup(frequent, found)
        likely = mixture.logs(found, np.repeat(seen, sizes))
        likely[there] = frequent_logs[where[there]]
        total = lambda of, values=None: np.bincount(of, values, len(sizes))
        rest = [pa.ListArray.from_arrays(np.append(0, np.cumsum(total(of[left]))).astype(np.int32), keys[left])
                for keys, left in ((hashes, ~known), (found, ~there))]
        sums = sizes, total(of[known]), total(of[known], logs[at[known]]), total(of, likely)
        return pa.StructArray.from_arrays([*map(pa.array, sums), *rest], fields=list(kind))

    kind = pa.struct({"tokens": pa.int64(), "known": pa.int64(), "logs": pa.float64(), "model": pa.float64(),
                      "words": pa.list_(pa.int64()), "pairs": pa.list_(pa.int64())})

    def score(texts: pa.Array, folds: pa.Array) -> pa.Array:
        done, hashes, seen, size = [pa.array([], kind)], [], [], 0
        for text, fold in zip(texts, folds.to_pylist()):
            hashes.append(hashed(tokens(text.as_py())))
            seen.append(int(fold != SCORED))
            size += len(hashes[-1])
            if size > SCORED_WORDS:
                done.append(score_some(hashes, seen))
                hashes, seen, size = [], [], 0
        return pa.concat_arrays(done + [score_some(hashes, seen)] if hashes else done)

    def gains(seen: int):
        """How much likelier a pair is than one seen ``seen`` times."""
        def gain(key: pa.Array, n: pa.Array) -> pa.Array:
            mixture, key = shared.value[0], key.to_numpy()
            return pa.array((mixture.logs(key, n.to_numpy()) - mixture.logs(key, seen)).astype(np.float64))
        return F.arrow_udf(gain, "double")("key", "n")

    schema = "tokens long, known long, logs double, model double, words array<long>, pairs array<long>"
    scored = F.arrow_udf(score, schema).asNondeterministic()(text, fold)
    others = F.struct(*(c for c in docs.columns if c not in ("text", into))).alias("doc")
    rows = written(docs.select(others, fold.alias("fold"), scored.alias("s"), F.monotonically_increasing_id().alias("row")), "scores", codec="zstd")
    of_words = (rows.select("row", F.explode("s.words").alias("key")).join(rare, "key")
                .select("row", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("logs"), F.lit(0.0).alias("new"), F.lit(0.0).alias("once")))
    of_pairs = (rows.select("row", F.explode("s.pairs").alias("key"))
                .join(seldom.select("key", gains(0).alias("new"), gains(1).alias("once")), "key")
                .select("row", F.lit(0).alias("known"), F.lit(0.0).alias("logs"), "new", "once"))
    rest = of_words.union(of_pairs).groupBy(F.col("row").alias("of")).agg(*(F.sum(c).alias(c) for c in ("known", "logs", "new", "once")))
    joined = rows.join(rest, F.col("row") == F.col("of"), "left")
    of_rest = lambda name: F.coalesce(name, F.lit(0))
    total, n_rare = math.log10(n_train + n_words + 1), n_train - int(n.sum()) + n_words - len(n) + 1
    # A rare word has its own share of their class, one added to every count.
    gain = F.when(F.col("fold") == SCORED, of_rest("new")).otherwise(of_rest("once"))
    model_score = F.col("s.model") + gain + of_rest("logs") - (F.col("s.tokens") - F.col("s.known")) * math.log10(n_rare)
    result = F.struct((F.col("fold") == SCORED).alias("held_out"), F.col("s.tokens").alias("n_tokens"), (F.col("s.known") + of_rest("known")).alias("n_known"),
                      F.lit(n_train).cast("long").alias("train_tokens"), (F.col("s.logs") + of_rest("logs") - F.col("s.tokens") * total).alias("base"),
                      model_score.alias("model"))
    return joined.select("doc", result.alias(free := free_name(docs, "scored"))).select("doc.*", free).withColumnRenamed(free, into)
