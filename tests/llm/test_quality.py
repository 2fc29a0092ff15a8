"""Repetition measures against a direct count."""

import random
from collections import Counter

from roadwatch.llm import quality

BLANK = " \t\n\x0b\x0c\r"


def split_words(text):
    out, word = [], ""
    for c in text + " ":
        if c in BLANK:
            out += [word] if word else []
            word = ""
        else:
            word += c
    return out


def covered(words, n):
    windows = Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    inside = set()
    for i in range(len(words) - n + 1):
        if windows[tuple(words[i:i + n])] > 1:
            inside.update(range(i, i + n))
    return inside


def test_measures_match_direct_count(spark):
    rng = random.Random(5)
    texts = [None, "", "\n \n", "a", "a a", "x " * 300, "é b c\n" * 40, "# a|b <c>\n\n# a|b <c>"]
    texts += ["".join(rng.choice(["a", "b", "Bé", "c", "#d"]) + rng.choice([" ", "\n", "\t", " \x0b"]) for _ in range(k))
              for k in (3, 20, 60, 200, 700)]
    texts.append(" ".join(f"w{i}" for i in range(5000)))
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(0, None, "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = quality.with_repetition(df).select("doc_id", "text", "repetition.*").collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.text or ""
        words = split_words(text)
        lines = text.split("\n")
        dup = [x for i, x in enumerate(lines) if split_words(x) and x in lines[:i]]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.n_dup_lines == len(dup)
        assert r.n_repeat_words == len(covered(words, 3))
        assert r.base_failed == (len(words) < 50 or 100 * r.n_repeat_words > 50 * len(words))
        for n, share in r.dup_ngram_shares.items():
            inside = sum(len(words[i]) for i in covered(words, n))
            assert abs(share - (inside / r.word_chars if words else 0)) < 1e-12
        assert r.kept <= (not r.base_failed)


def test_only_repetitive_texts_go(spark):
    plain = " ".join(f"word{i}" for i in range(80))
    listing = plain + "\n" + "\n".join(["one menu entry of this page stands here"] * 12)
    df = spark.createDataFrame([(1, plain, "x"), (2, listing, "x"), (None, plain, None)],
                               "doc_id long, text string, repetition string")
    kept = quality.keep_good(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {1, None}


def test_long_repeated_passages_have_lower_limits(spark):
    passage = " ".join(f"part{i}" for i in range(12))
    mixed = lambda share: " ".join(f"{passage} " + " ".join(f"w{n}x{i}" for i in range(share)) for n in range(10))
    df = spark.createDataFrame([(1, mixed(15)), (2, mixed(60))], "doc_id long, text string")  # 4 and 2 words of 10 are repeated
    judged = {r.doc_id: r.repetition for r in quality.with_repetition(df).collect()}
    assert not judged[1].base_failed and not judged[1].kept
    assert judged[2].kept


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert quality.keep_good(df).count() == 0
