"""Benchmark matches against a direct search for every window."""

import random
import re

from pyspark.sql import functions as F

from roadwatch.llm import contamination as con


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def direct(text, items, window):
    words, hit, owners = plain_words(text), set(), set()
    for item, item_text in items:
        w = plain_words(item_text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == w[i:i + n]:
                    hit.update(range(j, j + n))
                    owners.add(str(item))
    return len(words), hit, sorted(owners)


def made_up(seed, vocabulary, n):
    rng = random.Random(seed)
    text = lambda k: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(k))
    items = [(i, text(rng.choice([1, 2, 3, 4, 6, 9, 12]))) for i in range(n)]
    items += [(90, None), (91, ""), (92, "?!"), (3, items[3][1]), (93, items[0][1])]
    docs = [text(rng.choice([0, 1, 5, 30, 80])) for _ in range(60)]
    docs += [docs[0] + t for _, t in items if t] + [None, "", "--"]
    return items, docs


def test_matches_equal_direct_search(spark):
    for seed, vocabulary, window in ((1, ["a", "B", "é"], 4), (2, ["x", "Y", "z", "ß", "9"], 5), (3, [f"W{i}" for i in range(40)], 3)):
        items, docs = made_up(seed, vocabulary, 14)
        automaton = con.Automaton([(str(i), t) for i, t in items if t is not None], window)
        for text in docs:
            n, spans, owners = automaton.search(text or "")
            assert (n, {i for s, e in spans for i in range(s, e)}, owners) == direct(text, items, window)


def test_blocks_do_not_change_results(spark):
    items, docs = made_up(7, ["a", "b", "c", "d"], 20)
    bench = spark.createDataFrame([(*x, "-") for x in items], "item_id long, text string, matches string")
    df = spark.createDataFrame([(i, t, "-") for i, t in enumerate(docs)], "doc_id long, text string, more string")
    expected = {i: direct(t, items, 5) for i, t in enumerate(docs)}
    for chars in (10**6, 150):
        got = con.with_matches(df, bench, window=5, block_chars=chars)
        for r in got.select("doc_id", "matches.*", con.hit_words(F.col("matches.spans")).alias("n")).collect():
            n, hit, owners = expected[r.doc_id]
            assert (r.n_words, r.n, r["items"]) == (n, len(hit), owners)
            assert {i for s, e in r.spans for i in range(s, e)} == hit


def test_passages_are_cut(spark):
    item = "one two three four five six seven eight nine ten eleven"
    around = " ".join(f"clean{i}" for i in range(60))
    rows = [(1, f"{around}. {item.upper()}! {around}", 5), (2, around, 5), (3, item, 5), (4, None, None), (None, around, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: r for r in con.decontaminate(df, bench).collect()}
    assert set(got) == {1, 2, 4, None}
    assert got[1].text == f"{around}. ! {around}" and got[1].n_chars == len(got[1].text)
    assert got[2].text == around and got[2].n_chars == 5 and got[4].text is None
    assert con.decontaminate(df, bench.limit(0)).count() == 5
    assert con.decontaminate(df.limit(0), bench).count() == 0
