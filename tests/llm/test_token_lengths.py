"""Length histograms against direct sums."""

import base64

from roadwatch.llm import token_lengths as tl

#: A tiny vocabulary: all single bytes and two merges.
RANKS = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate([*(bytes([b]) for b in range(256)), b"ab", b"abab"]))


def test_sums_for_every_limit(spark):
    texts = ["ab", "abab", "a b", None, "", "xyz", "ab" * 9, "xyz", "é"]
    lengths = [1, 1, 3, 0, 0, 3, 3, 3, 2]
    lengths[6] = len(tl.encoding(RANKS).encode_ordinary("ab" * 9))
    df = spark.createDataFrame([(t, None if i % 2 else "en", 1) for i, t in enumerate(texts)], "text string, lang string, n_docs int")
    rows = tl.length_histogram(df, RANKS).collect()
    assert sum(r.n_docs for r in rows) == len(texts)
    for r in rows:
        assert r.docs_from == sum(n >= r.n_tokens for n in lengths)
        assert r.tokens == sum(lengths)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert abs(r.share - sum(n <= r.n_tokens for n in lengths) / len(lengths)) < 1e-12
    for r in tl.totals_at(tl.length_histogram(df, RANKS), [1, 2, 4, 100]).collect():
        assert r.truncated_tokens == sum(min(n, r.limit) for n in lengths)
        assert r.docs_reaching == sum(n >= r.limit for n in lengths)
    by = tl.length_histogram(df, RANKS, by=["lang"])
    assert {r.lang: r.tokens for r in by.collect()} == {"en": sum(lengths[::2]), None: sum(lengths[1::2])}
    assert tl.length_histogram(df.limit(0), RANKS).count() == 0
