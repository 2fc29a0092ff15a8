"""Personal data in texts, also where it is disguised, with its place in the original.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers as
they stand. Then a transducer rewrites the usual disguises ("jo [at] mail dot
com", "five five five", look-alike letters, invisible characters) and keeps,
for every piece it writes, the piece of the source it came from, so that what
is found in the rewritten text maps back to source characters.
"""

from __future__ import annotations

import re
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.texts import each_text

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# In rewritten text the limits of a number are stricter, so that neighbours don't run together.
CLEAR = {
    "email": re.compile(r"(?<![\w.%+-])[A-Za-z0-9_%+-]{1,64}(?:\.[A-Za-z0-9_%+-]{1,64}){0,8}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])"),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])"),
    "card": re.compile(r"(?<![\w.+-])(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{1,3})?)(?![\w-])"),
    "phone": re.compile(r"(?<![\w.+-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
                        r"|(?<![\w+])\+[0-9]{8,15}(?![\w-])|(?<![\w+-])[0-9]{10}(?![\w-])"),
}

#: Ten digits in a row can be a time, an ISBN or a count. They are a phone number only shortly after one of these words.
PHONE_WORDS = ("call", "cell", "contact", "dial", "fax", "handy", "mobile", "móvil", "number", "phone", "ring", "tel", "telefon", "telefono",
               "telephone", "teléfono", "téléphone", "tél", "whatsapp")
TELLING = re.compile(rf"(?<!\w)(?:{'|'.join(PHONE_WORDS)})(?!\w)[^0-9\n]{{0,16}}$", re.IGNORECASE)

# Cyrillic and Greek letters that look like the Latin ones below them.
LOOKS = "АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο"
LATIN = "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo"
#: One character for one, so that places stay the same: look-alikes, full-width forms, odd spaces and dashes.
FOLD = (dict(zip(map(ord, LOOKS), LATIN, strict=True))
        | {0xFEE0 + c: chr(c) for c in range(0x21, 0x7F)}
        | dict.fromkeys([0xA0, 0x202F, 0x3000, *range(0x2000, 0x200B)], " ")
        | dict.fromkeys([0x2212, *range(0x2010, 0x2016)], "-"))

DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_DIGIT = f"(?:{'|'.join(DIGITS)})"
_OPEN, _CLOSE = r"\s?[\[({<]\s?", r"\s?[\])}>]\s?"
#: Without brackets, "dot" only counts before one of these, and "at" before such a name.
_NAME_END = r"(?:[a-z0-9-]+ dot ){0,4}(?:com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es)\b"
DISGUISE = re.compile(
    rf"(?P<digits>\b(?:plus )?{_DIGIT}(?:[ ,.-]{{1,2}}{_DIGIT}){{6,}}\b)"
    rf"|(?P<at>{_OPEN}at{_CLOSE}| at (?=[a-z0-9-]+ dot {_NAME_END}))"
    rf"|(?P<dot>{_OPEN}dot{_CLOSE}| dot (?={_NAME_END}))"
    r"|(?P<hidden>[\u00AD\u200B-\u200D\u2060\uFEFF]+)", re.IGNORECASE)
#: Characters without which nothing but words can hide an identifier in an ASCII text.
MARKS = re.compile(r"[0-9@\[({<]")
SPELLED = re.compile(rf"(?:{_DIGIT}[ ,.-]{{1,2}}){{6}}{_DIGIT}")


def worth_a_look(text: str) -> bool:
    """False for most ASCII texts that have nothing to find, by quick tests. Other texts may hold any look-alike."""
    if not text.isascii() or MARKS.search(text):
        return True
    lowered = text.lower()
    return " dot " in lowered or sum(map(lowered.count, DIGITS)) > 6 and bool(SPELLED.search(lowered))


def luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def told(kind: str, text: str, start: int, end: int) -> bool:
    """False for ten bare digits without a word before them that tells of a phone."""
    return kind != "phone" or not text[start:end].isdigit() or bool(TELLING.search(text[max(0, start - 32):start]))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that stand undisguised: leftmost, not overlapping within a kind, by kind and start."""
    spans, end = [], 0
    for m in DOMAIN.finditer(text):  # an address starts as far left of its @ as the letters reach
        before = text[end:m.start()]
        local = len(before) - len(before.rstrip(LOCAL))
        end = m.end() if local else m.start()
        if local:
            spans.append(("email", m.start() - local, m.end()))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return spans


class Rewritten:
    """A text without its disguises; ``source`` maps a span of it to the original."""

    def __init__(self, text: str):
        self.starts, self.pieces = [], []  # where a piece starts here; its span in the source, and whether it was replaced
        out, at, done = [], 0, 0
        text = text.translate(FOLD)
        for m in DISGUISE.finditer(text):
            for start, end, new in ((done, m.start(), None), (*m.span(), self.plain(m))):
                piece = text[start:end] if new is None else new
                if piece:
                    self.starts.append(at)
                    self.pieces.append((start, end, new is not None))
                    out.append(piece)
                    at += len(piece)
            done = m.end()
        self.starts.append(at)
        self.pieces.append((done, len(text), False))
        self.text = "".join(out) + text[done:]

    @staticmethod
    def plain(m: re.Match) -> str:
        if m["digits"]:
            words = re.findall("[a-z]+", m["digits"].lower())
            return "".join("+" if w == "plus" else DIGITS[w] for w in words)
        return "@" if m["at"] else "." if m["dot"] else ""

    def source(self, start: int, end: int) -> tuple[int, int]:
        first, last = (bisect_right(self.starts, x) - 1 for x in (start, end - 1))
        a, b = self.pieces[first], self.pieces[last]
        return (a[0] if a[2] else a[0] + start - self.starts[first], b[1] if b[2] else b[0] + end - self.starts[last])


def find(text: str) -> tuple[list, list]:
    """The undisguised spans of ``text`` and those found after rewriting, which overlap no other span."""
    if not worth_a_look(text):
        return [], []
    plain, added = plain_spans(text), []
    clear = Rewritten(text)
    for kind in KINDS:
        for m in CLEAR[kind].finditer(clear.text):
            start, end = clear.source(*m.span())
            if valid(kind, m[0]) and told(kind, clear.text, *m.span()) and all(end <= s or e <= start for _, s, e in plain + added):
                added.append((kind, start, end))
    return plain, added


SPANS = "array<struct<kind:string,start:int,end:int>>"


def with_personal_data(docs: DataFrame, text: str = "text", into: str = "personal") -> DataFrame:
    """``docs`` with a struct column ``into``: the spans ``plain`` and ``disguised``.

    A span has its kind, start and end (exclusive) in code points of the
    original text. Null and empty texts have none. Rows are judged one by
    one; a column already named ``into`` is replaced.
    """
    return docs.withColumn(into, each_text(find, f"plain {SPANS}, disguised {SPANS}")(F.col(text)))
