"""Mixtures: quotas worked out by hand, and exact use of the documents."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from roadwatch.llm import mixing


def test_shortages_go_to_siblings_first(spark):
    # a: 10 + 1000 tokens, b: 1000 + 1000. Each half gets 600: a1 can only give 10 * 4, its sibling a2 gives the rest.
    leaves = spark.createDataFrame([("=a", "=1", 10), ("=a", "=2", 1000), ("=b", "=1", 1000), ("=b", "=2", 1000)],
                                   "node_0 string, node_1 string, tokens long")
    got = mixing.allot(leaves, ["node_0", "node_1"], [{}, {"1": 3, "2": 1}], 1200, 4)
    assert {(r.node_0[1:], r.node_1[1:]): round(r.quota, 6) for r in got.collect()} == {
        ("a", "1"): 40, ("a", "2"): 560, ("b", "1"): 450, ("b", "2"): 150}
    # All of a has 4040: what it lacks of its half of 10,000 goes to b.
    got = mixing.allot(leaves, ["node_0", "node_1"], [{}, {}], 10_000, 4)
    assert {(r.node_0[1:], r.node_1[1:]): round(r.quota, 6) for r in got.collect()} == {
        ("a", "1"): 40, ("a", "2"): 4000, ("b", "1"): 2980, ("b", "2"): 2980}


def test_leaves_left_out_make_no_room(spark):
    # Of a, only 10 tokens may be used, 4 times; the rest of its half goes to b.
    leaves = spark.createDataFrame([("=a", "=1", 1000), ("=a", "=2", 10), ("=b", "=2", 1000)], "node_0 string, node_1 string, tokens long")
    got = mixing.allot(leaves, ["node_0", "node_1"], [{}, {"1": 0}], 1000, 4)
    assert {(r.node_0, r.node_1): round(r.quota, 6) for r in got.collect()} == {("=a", "=2"): 40, ("=b", "=2"): 960}


def test_documents_fill_their_quota(spark):
    rows = [(i, "x" * (i % 50) * 4, ("en", "de", None)[i % 3], "s1" if i % 2 else "s2", "old") for i in range(3000)]
    df = spark.createDataFrame(rows + [(None, "abcd", "en", "s1", None), (7000, None, "en", "s1", None)],
                               "doc_id long, text string, lang string, source string, leaf string")
    weights = {"lang": {"en": 5, "de": 1}}
    got = mixing.mix(df, ["lang", "source"], weights, budget=150_000, max_epochs=5, seed=3)
    assert got.columns == [*df.columns, "n_tokens", "epoch"]
    drawn = got.collect()
    supply, used, uses = Counter(), Counter(), defaultdict(list)
    for r in df.select("lang", "source", mixing.estimated_tokens(F.col("text")).alias("n")).collect():
        supply[r.lang, r.source] += r.n
    for r in drawn:
        used[r.lang, r.source] += r.n_tokens
        uses[r.doc_id].append(r.epoch)
    # en wants 5/7 of 150,000, 107,143, and has 24,500 times 5 for it; each source gets half, to the nearest document below.
    for leaf, share in ((("en", "s1"), 5 / 14), (("en", "s2"), 5 / 14), (("de", "s1"), 1 / 14), ((None, "s2"), 1 / 14)):
        assert 150_000 * share - 50 <= used[leaf] <= 150_000 * share
    assert all(sorted(e) == list(range(1, len(e) + 1)) for e in uses.values())
    for leaf in supply:  # no document is used twice more than another of its leaf
        n = [len(uses[r[0]]) for r in rows if (r[2], r[3]) == leaf and r[1]]
        assert max(n) - min(n) <= 1
    assert sorted(map(str, drawn)) == sorted(map(str, mixing.mix(df.repartition(7), ["lang", "source"], weights, 150_000, 5, 3).collect()))


def test_everything_and_nothing(spark):
    df = spark.createDataFrame([(i, "abcdefgh", "en") for i in range(10)], "doc_id long, text string, lang string")
    assert mixing.mix(df, ["lang"], {}, budget=40, max_epochs=2).count() == 20
    assert mixing.mix(df, ["lang"], {}, budget=10**6, max_epochs=2).count() == 20
    assert mixing.mix(df, ["lang"], {}, budget=0).count() == 0
    assert mixing.mix(df.limit(0), ["lang"], {}).count() == 0
    assert mixing.mix(df, ["lang"], {"lang": {"en": 0}}, budget=40).count() == 0
