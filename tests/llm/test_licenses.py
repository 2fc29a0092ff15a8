"""Licence matches against directly computed Dice coefficients."""

import re
import textwrap

from roadwatch.llm import licenses


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def test_matches_equal_direct_dice(spark):
    mit = next(t for n, t in licenses.templates() if n == "MIT" and len(t) > 300)
    texts = [mit, "before\n" + mit.replace(", ", "\t").upper() + "\nafter", mit[:250], "Released under the MIT License.",
             "released under the MIT licence", "Licensed under CC BY-NC 4.0.", None, "", "word", "\n\n", "plain text about cats and dogs " * 9]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {(r.doc_id, r.match.line): r.match for r in licenses.find_licenses(df).collect()}
    expected = {}
    known = [(n, bigrams(t)) for n, t in licenses.templates()]
    for i, text in enumerate(texts):
        parts = list(enumerate(text.split("\n"))) if text is not None else []
        parts += [(None, text)] if len(parts) > 1 else []
        for line, part in parts:
            mine = bigrams(part)
            score, name = min((-2 * len(mine & b) / (len(mine) + len(b)), n) for n, b in known)
            if score <= -licenses.MIN_DICE:
                expected[i, line] = (name, -score)
    assert {k: m.license for k, m in got.items()} == {k: n for k, (n, _) in expected.items()}
    assert all(abs(got[k].dice - d) < 1e-12 for k, (_, d) in expected.items())
    assert {(0, 0), (1, 1), (3, 0), (5, 0)} <= set(got)
    assert licenses.find_licenses(df.limit(0)).count() == 0


def test_wrapped_and_embedded_licenses_are_found(spark):
    mit = next(t for n, t in licenses.templates() if n == "MIT" and len(t) > 300)
    code = "\n".join(f"value{i} = compute{i} ( {i} )" for i in range(200))
    wrapped = "\n".join(textwrap.wrap(mit, 60))
    prose = "cats and dogs sleep all day " * 5
    texts = ["# header\n" + wrapped + "\n" + code, prose + "Released under the MIT License. " + prose, code]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.match.line, r.match.last_line, r.match.license) for r in licenses.find_licenses(df).collect()}
    assert got == {(0, 1, 1 + wrapped.count("\n"), "MIT"), (1, 0, 0, "MIT")}
