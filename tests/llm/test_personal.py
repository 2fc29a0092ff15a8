"""Personal data spans. All names, addresses and numbers are made up for the tests."""

import random
import re

from roadwatch.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def good(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_plain_spans_match_the_patterns():
    rng = random.Random(3)
    bits = ["a", "b.c", "@", "@x.de", ".", "-", " ", "+", "1", "22", "255", "256", ".7", "(0)", "4111 1111 1111 1111",
            "+49 30 ", "é", "\n", "10.0.0.1", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 14)))
        expected = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if good(k, m[0])]
        assert personal.plain_spans(text) == expected, text


def found(text):
    plain, added = personal.find(text)
    return sorted((k, text[s:e]) for k, s, e in plain + added)


def test_disguises_map_back_to_the_source():
    assert found("write jo.doe [at] mail [dot] example [dot] com now") == [("email", "jo.doe [at] mail [dot] example [dot] com")]
    assert found("jo at example dot org, please") == [("email", "jo at example dot org")]
    assert found("jo (AT) example.org") == [("email", "jo (AT) example.org")]
    assert found("jо@exаmple.org") == [("email", "jо@exаmple.org")]
    assert found("jo\u200B@example.org!") == [("email", "jo\u200B@example.org")]
    assert found("call five five five, one two three, four five six seven today") == [
        ("phone", "five five five, one two three, four five six seven")]
    assert found("\uFF11\uFF10.1.2.3") == [("ip", "\uFF11\uFF10.1.2.3")]
    assert found("+1 (212) 555-0101 4111111111111111 10.2.3.4") == [
        ("card", "4111111111111111"), ("ip", "10.2.3.4"), ("phone", "+1 (212) 555-0101")]


def test_ten_digits_need_a_word_that_tells_of_a_phone():
    for text in ("created_at=1700000000", "ISBN 0306406152", "id: 1700000000", "count zero one two three four five six seven eight nine"):
        assert found(text) == [], text
    assert found("Phone: 2125550101") == [("phone", "2125550101")]
    assert found("my number is 2125550101, ask for Jo") == [("phone", "2125550101")]
    assert found("recall 2125550101") == []
    assert found("reach us on 212-555-0101") == [("phone", "212-555-0101")]


def test_disguises_beyond_ascii_need_no_other_mark():
    assert found("jo（at）mail（dot）com") == [("email", "jo（at）mail（dot）com")]
    assert found("jo at mail\u00A0dot\u00A0com") == [("email", "jo at mail\u00A0dot\u00A0com")]
    spelled = "\u00A0".join("five five five one two three four five six seven".split())
    assert found(f"call {spelled} today") == [("phone", spelled)]


def test_clean_text_has_no_spans():
    for text in ("we met at noon, dot your eyes", "one two buckle my shoe", "look at this dot there", "in 2024 it rose by 3.5 %",
                 "version 1.2.3", "", "x" * 200_000, "1" * 100_000, "@" * 50_000, "a." * 50_000, "+" * 50_000):
        assert personal.find(text) == ([], []), text[:40]


def test_rows_keep_their_columns(spark):
    rows = [(1, "a@b.cd", "x"), (1, "a@b.cd", "x"), (None, None, None), (2, "", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = personal.with_personal_data(df)
    assert got.columns == [*df.columns, "personal"]
    assert sorted(len(r.personal.plain) for r in got.collect()) == [0, 0, 1, 1]
    assert personal.with_personal_data(df.limit(0)).count() == 0
