"""The queries' own columns, on the smallest tables."""

import hashlib

from roadwatch.llm import personal, queries
from roadwatch.llm.texts import read_documents


def test_personal_data_digests(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in read_documents(spark, sf001).collect()}
    rows = queries.personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        plain, added = personal.find(texts[r.doc_id])
        line = lambda spans: ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert [r[f"n_{k}"] for k in personal.KINDS] == [sum(s[0] == k for s in plain) for k in personal.KINDS]
        assert r.base_sha256 == hashlib.sha256(line(plain).encode()).hexdigest()
        assert r.spans == line(sorted(plain + added, key=lambda s: (personal.KINDS.index(s[0]), s[1])))


def test_token_counts_and_scores_run(spark, sf001):
    n = read_documents(spark, sf001).count()
    assert sum(r.n_docs for r in queries.token_counts(spark, sf001).collect()) == n
    scores = queries.text_scores(spark, sf001).collect()
    assert len(scores) == n and all(r.score < 0 and r.base_score < 0 for r in scores)
