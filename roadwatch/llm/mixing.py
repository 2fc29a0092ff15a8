"""Draws a training mixture with target weights for a tree of domains, languages and sources.

The token budget flows from the root down by weight. What a node can't fill,
even by repeating its documents for the allowed number of epochs, goes to its
siblings, and only what they can't fill goes to its ancestors' siblings. Every
leaf then supplies its documents for some whole epochs, and for the rest a
prefix of their order in one more epoch, shuffled by a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.texts import free_name, written

MAX_EPOCHS = 4
#: The budget as a share of the tokens there are.
SHARE = 0.5
BUCKET_BITS = 12


def estimated_tokens(text: Column) -> Column:
    """Four bytes a token, a null text as none."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def label(column: str) -> Column:
    """A node's name as a string that is never null; only null itself becomes an empty one."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def weight_of(node: str, weights: dict[str, float]) -> Column:
    """The weight of a labelled node: 1 unless ``weights`` has another for its name."""
    pairs = [F.lit(x) for name, w in weights.items() for x in (f"={name}", float(w))]
    return F.coalesce(F.create_map(*pairs)[F.col(node)], F.lit(1.0)) if pairs else F.lit(1.0)


def allot(leaves: DataFrame, tree: list[str], weights: list[dict[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """``leaves`` (labels ``tree``, ``tokens``) with ``quota``, the tokens each shall supply; those that get none are left out.

    Within a parent, nodes get equal amounts for their weight, except those
    that are full: sorted by how soon they fill up, the first node that
    doesn't is where the common amount is known.
    """
    nodes = leaves.withColumns({"quota": F.lit(float(budget)), "room": F.col("tokens") * float(max_epochs)})
    for node, names in zip(tree, weights):  # a leaf left out at any level gives its ancestors no room
        nodes = nodes.filter(weight_of(node, names) > 0)
    for depth, names in enumerate(weights):
        parent, node = tree[:depth], tree[:depth + 1]
        children = nodes.groupBy(*node).agg(F.first("quota").alias("quota"), F.sum("room").alias("room"))
        children = children.withColumn("weight", weight_of(tree[depth], names)).filter("weight > 0 and room > 0")
        soonest = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), tree[depth])
        before = F.coalesce(F.sum("room").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        # The weights from here on, as a sum from the other end: a frame up to the end would be summed anew for each row.
        onward = F.sum("weight").over(Window.partitionBy(*parent).orderBy(F.desc(F.col("room") / F.col("weight")), F.desc(tree[depth]))
                                      .rowsBetween(Window.unboundedPreceding, 0))
        children = children.withColumn("level", (F.col("quota") - before) / onward)
        children = children.withColumn("open", F.when(F.col("room") > F.col("level") * F.col("weight"), F.col("level")))
        common = F.max("open").over(Window.partitionBy(*parent))
        share = F.when(F.col("open").isNull(), F.col("room")).otherwise(common * F.col("weight"))
        nodes = nodes.drop("quota").join(children.select(*node, share.alias("quota")), node)
    return nodes.select(*tree, "tokens", "quota").filter("quota > 0")


def mix(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: int | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """The documents of the mixture: the columns of ``docs`` with ``n_tokens`` and ``epoch``, one row for each use.

    ``levels``: the columns that make the tree, from the root down;
    ``weights``: by level and name, 1 where missing, 0 to leave a node out.
    ``budget``: tokens in all, ``SHARE`` of those in ``docs`` if None;
    ``tokens``: the size of a document, estimated from its bytes if None.
    A document without tokens isn't drawn. Rows with the same id, or without
    one, share a place in a leaf's order and are drawn together; null is a
    name like any other in the tree. Columns named ``n_tokens`` and ``epoch``
    are replaced.
    """
    docs = docs.withColumn("n_tokens", estimated_tokens(F.col("text")) if tokens is None else tokens).filter("n_tokens > 0")
    tree = [f"node_{i}" for i in range(len(levels))]
    labels = [label(c).alias(n) for c, n in zip(levels, tree)]
    sizes = written(docs.select(*labels, "doc_id", "n_tokens"), "sizes")
    leaves = written(sizes.groupBy(*tree).agg(F.sum("n_tokens").alias("tokens")), "leaves")
    if budget is None:
        budget = int(SHARE * (leaves.agg(F.sum("tokens")).first()[0] or 0))
    quota = allot(leaves, tree, [weights.get(level, {}) for level in levels], budget, max_epochs)
    full = F.floor(F.col("quota") / F.col("tokens") + 1e-9).cast("int")
    quota = written(quota.withColumn("full", full).withColumn("rest", F.col("quota") - F.col("full") * F.col("tokens")), "quotas")

    # A leaf may hold much of the corpus. Sums by bucket of the order show in which bucket its prefix ends; only that one is sorted.
    place = lambda full: F.xxhash64(F.lit(seed), full, F.col("doc_id"))
    bucket = lambda place: F.shiftright(place, 64 - BUCKET_BITS)
    placed = sizes.join(quota, tree).select(*tree, "rest", "n_tokens", place(F.col("full")).alias("place"))
    placed = placed.withColumn("bucket", bucket(F.col("place")))
    buckets = placed.groupBy(*tree, "rest", "bucket").agg(F.sum("n_tokens").alias("size"))
    buckets = buckets.withColumn("before", F.sum("size").over(Window.partitionBy(*tree).orderBy("bucket")) - F.col("size"))
    last = buckets.filter("before + size > rest").groupBy(*tree).agg(F.min("bucket").alias("bucket"), F.min("before").alias("before"))
    reached = F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*tree).orderBy("place"))
    ends = (placed.join(last, [*tree, "bucket"]).withColumn("reached", reached)
            .groupBy(*tree).agg(F.first("bucket").alias("bucket"), F.max(F.when(F.expr("reached <= rest"), F.col("place"))).alias("place")))
    prefix = F.struct("full", "bucket", "place")
    leaf, leaf_key = free_name(docs, "leaf"), free_name(docs, "leaf_key")
    quota = written(quota.join(ends, tree, "left").select(F.concat_ws("\x00", *tree).alias("key"), prefix.alias(leaf)), "prefixes")

    key = F.concat_ws("\x00", *(label(c) for c in levels))
    drawn = docs.join(quota.withColumnRenamed("key", leaf_key), key == F.col(leaf_key))
    here, end = place(F.col(leaf)["full"]), F.col(leaf)
    within = end["bucket"].isNull() | (bucket(here) < end["bucket"]) | F.coalesce((here <= end["place"]), F.lit(False))
    uses = F.col(leaf)["full"] + within.cast("int")
    return (drawn.filter(uses > 0)
            .select(*(c for c in docs.columns if c != "epoch"), F.explode(F.sequence(F.lit(1), uses)).alias("epoch")))
