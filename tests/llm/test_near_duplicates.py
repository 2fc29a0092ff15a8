"""Groups of similar texts against a comparison of all pairs."""

import random
import re

import pytest

from roadwatch.llm import near_duplicates as near


def direct(rows):
    sets = {}
    for doc, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for c in "\t\n\x0b\x0c\r":
            lowered = lowered.replace(c, " ")
        w = [x for x in lowered.split(" ") if x]
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            changed |= (group[a], group[b]) != (low, low)
            group[a] = group[b] = low
    return {d: (len(s), group[d]) for d, s in sets.items()}


def made_up(seed, frequent):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randint(0, 9))
    passage = " ".join(word() for _ in range(40))
    rows = []
    for size in (1, 3, 4, 5, 6, 9, 14, 30, 60, 90, 200):
        for _ in range(4):
            base = [word() for _ in range(size)]
            for copy in range(5):
                changed = list(base)
                for _ in range(int(rng.random() * size * 0.06 + 0.4)):
                    changed[rng.randrange(size)] = word()
                text = " ".join(changed[:rng.randint(max(1, int(size * 0.85)), size)])
                rows.append(text.upper() if copy == 3 else text + (" " + passage if frequent else ""))
    rows += [None, "", " \n", rows[0], rows[0], rows[7], passage, passage + " end", "é ß", "É ß"]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("seed,frequent", [(1, False), (2, True)])
def test_groups_equal_all_pairs(spark, seed, frequent):
    rows = made_up(seed, frequent)
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n int").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.group_similar(df).collect()}
    assert got == direct(rows)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    df = spark.createDataFrame([(3, text), (2, text + " end"), (5, "other"), (None, text), (7, None)], "doc_id long, text string")
    kept = near.keep_one_each(df)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "5", "7", "None"]
    assert near.keep_one_each(df.limit(0)).count() == 0


def test_sketch_distance_counts_bits_in_compiled_code(spark, scratch, capsys):
    rng = random.Random(3)
    sketch = lambda: [rng.getrandbits(64) - 2 ** 63 for _ in range(near.SKETCH_WORDS)]
    rows = [(sketch(), sketch()) for _ in range(20)] + [([7] * near.SKETCH_WORDS, [7] * near.SKETCH_WORDS)]
    spark.createDataFrame(rows, "a array<long>, b array<long>").write.parquet(f"{scratch}/sketches")
    table = spark.read.parquet(f"{scratch}/sketches")
    got = table.select("a", "b", near.sketch_distance(table.a, table.b).alias("d")).collect()
    assert [r.d for r in got] == [sum(((x ^ y) & (2 ** 64 - 1)).bit_count() for x, y in zip(r.a, r.b)) for r in got]
    table.filter(near.sketch_distance(table.a, table.b) <= 900).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert all(n < 8000 for n in sizes)  # the JVM compiles no larger method
