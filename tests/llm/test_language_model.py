"""Language model scores: the word score against direct sums, the mixture on held-out texts."""

import math
import random
import zlib
from collections import Counter

from roadwatch.llm import language_model as lm


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    return [w for w in lowered.split(" ") if w] + ["\n"]


def made_up():
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["the", "The", "cat", "é", "sat,", f"x{rng.randint(0, 400)}"]) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    return rows + [(1000, None), (1001, " \n "), (5, "again\tagain"), (None, "no id"), (2000, "zzqx " * 3)]


def test_word_scores_match_direct_sums(spark, monkeypatch):
    monkeypatch.setattr(lm, "HEAD_WORDS", 20)
    rows = made_up()
    out = lambda d: d is not None and zlib.crc32(str(d).encode()) % 7 == 2
    counts = Counter(w for d, t in rows if not out(d) for w in words(t))
    n, v = sum(counts.values()), len(counts)
    df = spark.createDataFrame([(*r, "-") for r in rows], "doc_id long, text string, row string").repartition(3)
    got = lm.score_texts(df)
    assert got.columns == ["doc_id", "row", "score"]
    expected = sorted((str(d), out(d), len(words(t)), sum(counts[w] > 0 for w in words(t)), n,
                       round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words(t)), 6)) for d, t in rows)
    found = [(str(r.doc_id), r.score.held_out, r.score.n_tokens, r.score.n_known, r.score.train_tokens, round(r.score.base, 6)) for r in got.collect()]
    assert sorted(found) == expected


def direct_model(rows, numbered):
    """The mixed pairs worked out text by text. ``numbered``: the words that aren't in the class of rare ones."""
    fold = lambda d: 0 if d is None else zlib.crc32(str(d).encode()) % 7
    known = lambda w: w if w in numbered else None
    pairs, apart, n, n_apart, single = Counter(), Counter(), Counter(), Counter(), Counter()
    for d, t in rows:
        if fold(d) != 2:
            for before, w in zip(["\n", *words(t)], words(t)):
                pair = known(before), known(w)
                pairs[pair] += 1
                n[pair[1]] += 1
                single[w] += 1
                apart[pair] += fold(d) == 3
                n_apart[pair[1]] += fold(d) == 3
    size = len(numbered) + 1

    def chances(pair, pairs, n):
        share = n[pair[1]] / sum(n.values())
        return pairs[pair] / n[pair[0]] if n[pair[0]] else share, share, 1 / size

    rest = n - n_apart
    weights = {b: [1 / 3] * 3 for b in range(64)}
    cases = [(p, rest[p[0]].bit_length(), chances(p, pairs - apart, rest)) for p in apart if apart[p]]
    for _ in range(30):
        sums = {b: [1e-3] * 3 for b in range(64)}
        for p, b, c in cases:
            parts = [x * w for x, w in zip(c, weights[b])]
            for i in range(3):
                sums[b][i] += apart[p] * parts[i] / sum(parts)
        weights = {b: [x / sum(s) for x in s] for b, s in sums.items()}
    rare = {w: c for w, c in single.items() if w not in numbered}

    def score(t):
        total = 0
        for before, w in zip(["\n", *words(t)], words(t)):
            pair = known(before), known(w)
            total += math.log10(sum(x * y for x, y in zip(chances(pair, pairs, n), weights[n[pair[0]].bit_length()])))
            total += 0 if w in numbered else math.log10((rare.get(w, 0) + 1) / (sum(rare.values()) + len(rare) + 1))
        return total

    return score


def test_mixture_matches_a_direct_one(spark, monkeypatch):
    monkeypatch.setattr(lm, "HEAD_WORDS", 5)  # all others are rare
    monkeypatch.setattr(lm, "HEAD_PAIRS", 12)
    rows = made_up()
    got = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    direct = direct_model(rows, {"the", "cat", "é", "sat,", "\n"})
    texts = Counter((d, round(direct(t) / len(words(t)), 2)) for d, t in rows)
    near = lambda r: min(abs(r.score.model / r.score.n_tokens - x) for d, x in texts if d == r.doc_id)
    assert len(got) == len(rows) and max(map(near, got)) < 0.02  # weights are learned on rounded chances


def test_word_order_counts_in_held_out_texts(spark):
    rng = random.Random(4)
    sentences = [" ".join(rng.sample(["the", "dog", "sat", "on", "a", "mat", "by", "night"], 8)) for _ in range(5)]
    rows = [(i, " ".join(rng.choice(sentences) for _ in range(5))) for i in range(400)]
    rows += [(i + 1000, " ".join(sorted(t.split(), key=lambda _: rng.random()))) for i, t in rows if zlib.crc32(str(i + 1000).encode()) % 7 == 2]
    got = [r for r in lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.score.held_out]
    mean = lambda found: sum(r.score.model / r.score.n_tokens for r in found) / len(found)
    ordered, shuffled = [r for r in got if r.doc_id < 1000], [r for r in got if r.doc_id >= 1000]
    assert mean(ordered) > mean(shuffled) + 0.3
    assert mean(ordered) > sum(r.score.base / r.score.n_tokens for r in ordered) / len(ordered) + 0.3


def test_empty_table(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    one = spark.createDataFrame([(0, None)], "doc_id long, text string")
    assert lm.score_texts(one).first().score.n_tokens == 1
