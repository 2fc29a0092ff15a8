"""Texts rearranged for filling in their middle: cuts against slicing the units, and exact round trips."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadwatch.llm import infilling


def direct(key, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    h = [int(g, 16) for g in re.findall(".{8}", sha256(f"42:{key}".encode()).hexdigest())]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", text, None, None
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return len(units), "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


@given(st.integers(0, 10**6), st.lists(st.sampled_from(["word", " ", "\n\t", "é", "😀 x", "<", "P>", " ", "  "]), max_size=700))
def test_cuts_fall_between_units(key, parts):
    text = "".join(parts)
    assert infilling.rearranged(str(key), text) == direct(key, text)


@pytest.mark.parametrize("n", [0, 1, 15, 16, 17, 256, 257, 5000])
def test_lanes_count_exactly(n):
    lengths = np.arange(n) % 7 + 1
    units = infilling.SkipList(lengths)
    before = np.append(0, np.cumsum(lengths))
    for cut in {0, 1, 16, 17, n // 2, n - 1, n} & set(range(n + 1)):
        assert units.characters(cut) == before[cut]


def test_round_trip_and_odd_rows(spark):
    texts = [None, "", " \n ", "<P>a", "a<M>", "a", "long " * 100_000, "x<", ">y <S", "é 😀\n\n z"] + [f"one two {i}\nthree  four" for i in range(60)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(5, "a", "x"), (None, "a b c", "x")], "doc_id long, text string, infilling string")
    rows = infilling.fill_in_middle(df).withColumn("again", infilling.restored(F.col("infilling.text"), F.col("infilling.form"))).collect()
    assert len(rows) == len(texts) + 2
    assert {r.infilling.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert r.again == (r.text or "")
        assert tuple(r.infilling) == direct("" if r.doc_id is None else r.doc_id, r.text or "")
    assert infilling.fill_in_middle(df.limit(0)).count() == 0
