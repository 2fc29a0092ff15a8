"""Finds texts whose sets of word shingles are similar, and groups them.

Hashes of a text's shingles are combined by exclusive or, so that what two
texts share cancels out and only their symmetric difference counts: similar
texts differ in few places. For each band of sizes the shingles are dealt into
more blocks than the difference of similar sets has members, so that some
blocks are equal in both, and texts meet in a join on block values. A parity
sketch, one bit flipped per shingle, then bounds the difference of those that
met, and texts near the limit are compared shingle by shingle.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from roadwatch.llm.components import components
from roadwatch.llm.texts import free_name, written

WORDS = 5
PERCENT = 80
#: Sizes of one band; a text is in the band of its own size and in those of larger texts that may be similar.
BAND = 1.35
#: Up to this size every shingle is a block of its own.
SINGLE = 60
#: Blocks beyond those that the difference can touch, as a share of these.
SPARE = 0.3
#: Blocks used of larger texts. Two similar texts then have under ``COMMON`` equal ones in less than one of a billion cases.
KEPT = 63
COMMON = 3
SKETCH_WORDS = 32

_UPPER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit values, another function for each seed."""
    values = (values + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``WORDS`` words; a shorter text is one run."""
    words = text.encode().translate(_UPPER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - WORDS + 1)
    total = np.full(runs, min(len(words), WORDS), np.uint64)
    for i in range(min(len(words), WORDS)):
        total = total * np.uint64(0x94D049BB133111EB) + hashes[i:i + runs]
    total = np.sort(mixed(total, WORDS))
    return total[np.r_[True, total[1:] != total[:-1]]]


def difference(sizes: int) -> int:
    """The largest symmetric difference of two similar sets with ``sizes`` members together."""
    return (100 - PERCENT) * sizes // (100 + PERCENT)


@cache
def bands(power: int) -> list[tuple[int, int]]:
    """The first and last size of each band up to that which holds 2 to the ``power``."""
    found = [(1, 1)]
    while found[-1][1] < 2 ** power:
        first = found[-1][1] + 1
        found.append((first, max(first, int(first * BAND))))
    return found


def block_values(hashes: np.ndarray, band: int, last: int) -> tuple[np.ndarray, int]:
    """One value for each block that isn't empty, of the first ``KEPT`` ones, and the number of all blocks.

    A block is a range of the hashes, which are in order.
    """
    most = difference(2 * last)
    blocks = most + 1 + int(SPARE * most)
    block = (hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    used = np.searchsorted(block, KEPT)
    hashes, block = hashes[:used], block[:used]
    if not used:
        return hashes, blocks
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    return mixed(np.bitwise_xor.reduceat(hashes * np.uint64(0xD6E8FEB86659FD93), starts) ^ mixed(block[starts], 1000 + band), 103), blocks


def meeting_values(hashes: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """For each band of a set, its values there, and how many of them any similar set has too."""
    n, found = len(hashes), []
    for band, (first, last) in enumerate(bands((2 * n).bit_length()) if n else []):
        if last < n or first * PERCENT > n * 100:
            continue
        reach = difference(n + min(last, n * 100 // PERCENT))
        if last <= SINGLE:
            values, common = mixed(hashes, 1000 + band), n - reach
        else:
            values, blocks = block_values(hashes, band, last)
            common = len(values) - reach if blocks <= KEPT else COMMON
            if common < 1:  # Two such sets may have only empty blocks in common.
                full = (hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
                empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), full)
                values = np.r_[values, mixed(empty, 2000 + band)]
        found.append((max(1, common), values.view(np.int64)))
    return found


def summary(text: str) -> tuple[int, int, np.ndarray, list[tuple[int, np.ndarray]]]:
    """The size of a text's set, a hash of it, its parity sketch, and its meeting values."""
    hashes = shingles(text)
    bits = 64 * SKETCH_WORDS
    sketch = np.bincount((hashes >> np.uint64(5)).astype(np.int64) & (bits - 1), minlength=bits)
    value = int(np.bitwise_xor.reduce(mixed(hashes, 105)).view(np.int64)) if len(hashes) else 0
    return len(hashes), value, np.packbits(sketch.astype(np.uint8) & 1).view(np.int64), meeting_values(hashes)


def lists(items: list, values: pa.Array) -> pa.ListArray:
    """``values`` cut into lists as long as ``items``."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, items)]), pa.int32()), values)


def summaries(texts: pa.Array) -> pa.Array:
    """The summaries of a batch, as flat buffers: Python numbers would take several times the memory of the texts."""
    sizes, values, sketches, bands = zip(*(summary(t.as_py()) for t in texts)) if len(texts) else ((), (), (), ())
    flat = [band for in_text in bands for band in in_text]
    join = lambda arrays: pa.array(np.concatenate([np.empty(0, np.int64), *arrays]))
    in_band = pa.StructArray.from_arrays([pa.array([common for common, _ in flat], pa.int32()),
                                          lists([v for _, v in flat], join([v for _, v in flat]))], ["common", "values"])
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(values, pa.int64()), lists(sketches, join(sketches)),
                                       lists(bands, in_band)], ["n", "value", "sketch", "bands"])


SUMMARY = "n long, value long, sketch array<long>, bands array<struct<common:int,values:array<long>>>"


def meetings(sets: DataFrame) -> DataFrame:
    """``id`` and ``value`` where several sets have the value.

    A similar set has at least ``common`` of a set's values in a band. So sets
    with fewer shared values have no partner, and of the others' values, from
    rare to frequent, the last ``common - 1`` aren't needed for a meeting.
    """
    each = (sets.select("id", F.posexplode("bands").alias("band", "in_band"))
            .select("id", "band", "in_band.common", F.explode("in_band.values").alias("value")))
    shared = (each.groupBy("value").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("sets"))
              .filter("least != most").select("value", "sets"))
    met = each.join(shared, "value").groupBy("id", "band", "common").agg(F.sort_array(F.collect_set(F.struct("sets", "value"))).alias("values"))
    return (met.filter(F.size("values") >= F.col("common"))
            .select("id", F.explode(F.slice("values", F.lit(1), F.size("values") - F.col("common") + 1)).alias("v")).select("id", "v.value"))


def similar(a: Column, b: Column) -> Column:
    """Whether two texts are similar: their shingles compared one by one."""
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = shingles(x.as_py()), shingles(y.as_py())
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= PERCENT * (len(x) + len(y) - common))
        return pa.array(out, type=pa.bool_())

    return F.arrow_udf(compare, "boolean").asNondeterministic()(a, b)


def sketch_distance(a: Column, b: Column) -> Column:
    """The number of bits in which two sketches differ.

    A sum written out word by word makes a method too long for the JVM to
    compile, and each pair then takes several times as long.
    """
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)


def links(both: DataFrame, texts: DataFrame) -> DataFrame:
    """The similar ones of the pairs ``a``, ``b``, given with their sizes and sketches.

    The sketches' distance is at most the sets' difference, and near the
    distance expected of it. Pairs are taken or left by it where it is so far
    from that of the largest difference allowed that chance can't explain it
    (less than one in a billion); the texts of the others are compared.
    """
    bits = 64 * SKETCH_WORDS
    distance = sketch_distance(F.col("sketch_a"), F.col("sketch_b"))
    most = (F.col("n_a") + F.col("n_b")) * ((100 - PERCENT) / (100 + PERCENT))
    expected = (1 - F.exp(most * (-2 / bits))) * (bits / 2)
    sure = distance + most / 4 + 6 <= expected
    near = both.filter(distance <= F.least(most + 0.001, expected + 3.5 * bits ** 0.5)).select("a", "b", sure.alias("sure"))
    near = written(near.distinct(), "near-pairs")
    open_pairs = near.filter("not sure").select("a", "b")
    wanted = open_pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = written(texts.join(wanted, "id", "left_semi"), "near-texts")
    compared = (open_pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return written(near.filter("sure").select("a", "b").union(compared.filter(similar(F.col("text_a"), F.col("text_b"))).select("a", "b")), "similar-pairs")


def side(sets: DataFrame, name: str) -> DataFrame:
    return sets.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))


def still_open(met: DataFrame, groups: DataFrame) -> DataFrame:
    """``met`` where sets of several ``groups`` meet, with each set's group as ``part`` and the value's largest group as ``main``."""
    known = met.select("value", "id").join(groups, F.col("id") == F.col("node"), "left").select("value", "id", F.coalesce("component", "id").alias("part"))
    sizes = known.groupBy("value", "part").count().groupBy("value").agg(F.max_by("part", "count").alias("main"), F.count("*").alias("parts"))
    return written(known.join(sizes.filter("parts > 1").drop("parts"), "value"), "open-meetings")


def with_centres(known: DataFrame, order: Column) -> DataFrame:
    """Pairs of each set and the first one by ``order`` that has the same value, where they aren't in the same group yet."""
    centres = known.groupBy("value").agg(F.min_by(F.struct("id", "part"), order).alias("centre"))
    return (known.join(centres, "value").filter("part != centre.part")
            .select(F.greatest("id", "centre.id").alias("a"), F.least("id", "centre.id").alias("b")).distinct())


def group_similar(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``: ``n_shingles``, and ``component_id``, the smallest id that similar texts connect it with.

    Texts are similar if they share at least ``PERCENT`` of the shingles that
    either has. Null texts and those without words have no shingles and are
    alone. Rows without an id are left out; of rows with the same id, the
    one with the largest text counts.

    Texts that meet are first compared with one of them, then with one drawn
    for each value, which connects nearly all; where several groups are left,
    the texts outside the largest are compared with all others there.
    """
    docs = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")).dropna(subset="id")
    about = F.arrow_udf(summaries, SUMMARY).asNondeterministic()("text").alias("about")
    sets = written(docs.select("id", about).select("id", "about.*"), "sets")
    classes = sets.filter("n > 0").groupBy("n", "value").agg(F.min("id").alias("class"))
    members = written(sets.select("id", "n", "value").join(classes, ["n", "value"]).select("id", "class"), "classes")
    met = written(meetings(sets.join(classes.withColumnRenamed("class", "id"), ["id", "n", "value"], "left_semi")), "meetings")

    def compared(pairs: DataFrame) -> DataFrame:
        return links(pairs.join(side(sets, "a"), "a").join(side(sets, "b"), "b"), docs)

    found = compared(with_centres(met.withColumn("part", F.col("id")), F.col("id")))
    known = still_open(met, found.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
    found = found.union(compared(with_centres(known, F.xxhash64("id", "value"))))
    groups = components(found)
    known = still_open(known, groups)
    outside = known.filter("part != main").select("value", F.col("id").alias("a"), F.col("part").alias("part_a")).join(side(sets, "a"), "a")
    rest = known.select("value", F.col("id").alias("b"), F.col("part").alias("part_b")).join(side(sets, "b"), "b")
    more = links(outside.join(rest, "value").filter("part_a != part_b"), docs)
    if not more.isEmpty():
        groups = components(found.union(more))
    whole = members.join(groups, F.col("class") == F.col("node"), "left").select("id", F.coalesce("component", "class").alias("component"))
    return (sets.groupBy("id").agg(F.max("n").alias("n_shingles"))
            .join(whole.groupBy("id").agg(F.min("component").alias("component")), "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest id; rows without an id stay."""
    group = free_name(docs, "group")
    rest = group_similar(docs).filter("doc_id != component_id").select(F.col("doc_id").alias(group))
    return docs.join(rest, docs["doc_id"] == F.col(group), "left_anti")
