"""Line deduplication against a direct count."""

import random
from collections import defaultdict

from roadwatch.llm import lines

BLANK = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def direct(rows, min_chars, min_docs):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(BLANK))].add(doc)
    out = {}
    for doc, text in rows:
        all_lines = (text or "").split("\n")
        keys = [lower(x.strip(BLANK)) for x in all_lines]
        stay = [x for x, k in zip(all_lines, keys) if len(k) < min_chars or len(holders[k]) < min_docs or doc == max(holders[k])]
        out[doc] = (len(all_lines), len(all_lines) - len(stay), "\n".join(stay))
    return out


def test_lines_match_direct_count(spark):
    rng = random.Random(11)
    pool = ["", " ", "short", "Éa line of text", "éa line of text", "A Line Of Text", " a line of text\t", "another line\r", "x" * 12, "X" * 12]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 9)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "\n\n"), (503, "\n".join(f"line number {i}" for i in range(20000)))]
    df = spark.createDataFrame([(*r, "-", 1, 2) for r in rows], "doc_id long, text string, row string, of int, of_row int")
    for batches, min_docs in ((1, 5), (4, 5), (5, 60)):
        got = lines.dedup_lines(df, min_chars=8, min_docs=min_docs, batches=batches)
        assert got.columns == [*df.columns, "lines"]
        expected = direct(rows, 8, min_docs)
        found = {r.doc_id: (r["lines"].n_lines, r["lines"].n_dropped, r.text or "") for r in got.collect()}
        assert found == expected
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def test_odd_rows(spark):
    line = "this line is long enough to be compared with others"
    rows = [(i, line) for i in range(5)] + [(4, line), (None, line), (None, None)]
    got = lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in got) == [
        (-1, ""), (-1, ""), (0, ""), (1, ""), (2, ""), (3, ""), (4, line), (4, line)]
    assert lines.dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
