"""A Merkle manifest of a table: one root digest, and for every row a proof that leads to it.

Each group of rows has a tree of its own, and the groups' roots are the leaves
of a last tree. Nodes are worked off in time-forward order: a node's label is
its level and place, and a priority queue ordered by label hands the digests
of children to their parents. A sweep back over the same nodes hands every
node's proof to its children. A task holds the queue of one block, a subtree
of a few hundred leaves; what passes from block to block goes through Spark's
sorted shuffles, so no task holds a tree.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workmetrics.sources.sinks import materialize

#: Levels of a tree that one task folds at a time.
BLOCK_LEVELS = 8
_STEP = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])


def leaf_digest(*values: Column) -> Column:
    """Hex SHA-256 of the values in order, each ``-`` if NULL, else its UTF-8 length, a colon and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to by a proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof as one text, from the leaf's level up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _height(nodes: int, fanout: int) -> int:
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // fanout), levels + 1
    return levels


def _rise(digests: list[str], levels: int, fanout: int) -> tuple[str, list[tuple[tuple[int, int], list[str]]]]:
    """The digest over a block's nodes, and each inner node's label with its children's digests, in label order."""
    queue = [((1, place // fanout), place, digest) for place, digest in enumerate(digests)]
    nodes = []
    while queue[0][0][0] <= levels:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        nodes.append((label, children))
        level, place = label
        heapq.heappush(queue, ((level + 1, place // fanout), place, sha256("".join(children).encode()).hexdigest()))
    return queue[0][2], nodes


def _descend(nodes: list, above: list[tuple[str, str]], levels: int, fanout: int) -> list[list[tuple[str, str]]]:
    """The proof of each leaf of a block, from the proof of the block's own digest."""
    proofs = {(levels, 0): above}
    for (level, place), children in reversed(nodes):
        rest = proofs.pop((level, place))
        for k in range(len(children)):
            step = "".join(children[:k]), "".join(children[k + 1 :])
            proofs[level - 1, place * fanout + k] = [step, *rest]
    return [proofs[0, place] for place in range(len(proofs))]


def _ordered(leaves: DataFrame, tree: Column, order: list[Column]) -> DataFrame:
    """(tree, place, n, digest, row): leaves with their place in their tree, from 0 without gaps, and its size.

    Rows are range-sorted and stored once. A place is the row's position in its
    partition, moved on by the tree's rows in the partitions before. A running
    number as the last sort key lets many equal rows spread over partitions.
    """
    keyed = leaves.select(
        tree.alias("tree"), F.struct(*order, "digest", F.monotonically_increasing_id()).alias("key"), "digest", "row"
    )
    dealt = keyed.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key")
    stored = materialize(dealt.select("tree", "digest", "row", F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", 33)
    sizes = stored.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    by_tree = Window.partitionBy("tree")
    before = by_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")
    starts = sizes.select(F.col("tree").alias("of"), F.col("part").alias("of_part"), shift.alias("shift"), F.sum("rows").over(by_tree).alias("n"))
    placed = stored.join(starts, (part == F.col("of_part")) & F.col("tree").eqNullSafe(F.col("of")))
    return placed.select("tree", (F.col("at") + F.col("shift")).alias("place"), "n", "digest", "row")


def _prove(leaves: DataFrame, tree: Column, order: list[Column], fanout: int) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Folds all trees up and returns (their roots, a function that hands proofs down to the leaves).

    The function takes (tree, above, subroot, root), a row for each tree, and
    returns (row, proof, subroot, root) for each leaf.
    """
    width = fanout**BLOCK_LEVELS
    layers = [_ordered(leaves, tree, order)]
    kind, row = layers[0].schema["tree"], layers[0].schema["row"]
    roots = T.StructType([kind, *(T.StructField(c, T.LongType()) for c in ("place", "n")), T.StructField("digest", T.StringType())])

    def rise(key: tuple, block: pa.Table) -> pa.Table:
        block, n = block.sort_by("place"), block["n"][0].as_py()
        digest, _ = _rise(block["digest"].to_pylist(), min(BLOCK_LEVELS, _height(n, fanout)), fanout)
        return pa.table({"tree": pa.array([key[0].as_py()], block["tree"].type), "place": [key[1].as_py()], "n": [-(-n // width)], "digest": [digest]})

    def blocks(layer: DataFrame) -> DataFrame:
        return layer.withColumn("block", F.floor(F.col("place") / width))

    largest = layers[0].agg(F.max("n")).first()[0] or 0
    while True:
        layers.append(materialize(blocks(layers[-1].drop("row")).groupBy("tree", "block").applyInArrow(rise, roots)))
        largest = -(-largest // width)
        if largest <= 1:
            break

    def descend(key: tuple, block: pa.Table) -> pa.Table:
        down, block = block.filter(pa.compute.is_null(block["place"])), block.filter(pa.compute.is_valid(block["place"])).sort_by("place")
        above, levels = down["above"][0].as_py(), min(BLOCK_LEVELS, _height(block["n"][0].as_py(), fanout))
        _, nodes = _rise(block["digest"].to_pylist(), levels, fanout)
        proofs = _descend(nodes, [(s["before"], s["after"]) for s in above], levels, fanout)
        steps = [s for p in proofs for s in p]
        ends = [0]
        for p in proofs:
            ends.append(ends[-1] + len(p))
        pairs = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)], ["before", "after"])
        same = {c: pa.array([down[c][0].as_py()] * len(block), pa.string()) for c in ("subroot", "root")}
        kept = {c: block[c] for c in ("tree", "place", "row") if c in block.column_names}
        return pa.table(kept | {"above": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)} | same)

    def hand_down(tops: DataFrame) -> DataFrame:
        down = tops.withColumn("place", F.lit(0).cast("long"))
        told = [T.StructField("above", T.ArrayType(_STEP)), T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType())]
        for k in range(len(layers) - 2, -1, -1):
            messages = down.select("tree", F.col("place").alias("block"), "above", "subroot", "root")
            both = blocks(layers[k]).unionByName(messages, allowMissingColumns=True)
            fields = [kind, T.StructField("place", T.LongType()), *([row] if k == 0 else []), *told]
            down = both.groupBy("tree", "block").applyInArrow(descend, T.StructType(fields))
        return down.select("row", F.col("above").alias("proof"), "subroot", "root")

    return layers[-1], hand_down


def merkle_manifest(
    rows: DataFrame, digest_col: str, group_col: str, order_col: str, fanout: int = 2, prefix: str = ""
) -> DataFrame:
    """Adds subroot, root and proof to every row.

    ``digest_col`` holds the rows' leaf digests as hex text. The leaves of a
    group ascend by ``order_col``, NULL first and ties by digest; equal rows may
    change places. Every ``fanout`` consecutive nodes become the SHA-256 of their
    concatenated hex digests (so does a shorter last run, even of one) until one
    is left, the group's subroot. A lone leaf is its own subroot. The subroots,
    ordered by group with NULL first, become the root in the same way.

    A proof lists for each level, from the leaf to the root, the digests before
    and after the node in its run; ``folded`` recomputes the root from it. An
    empty table gives an empty result. ``prefix`` is put before the three new
    names where the rows already have columns of that name.
    """
    leaves = materialize(rows.select(F.col(digest_col).alias("digest"), F.struct(*rows.columns).alias("row")))  # range sorting reads its input twice
    subroots, to_leaves = _prove(leaves, F.col(f"row.{group_col}"), [F.col(f"row.{order_col}").alias("order")], fanout)
    tops = subroots.select("digest", F.struct("tree").alias("row"))
    root, to_groups = _prove(tops, F.lit(0), [F.col("row.tree")], fanout)
    last = root.select("tree", F.array().cast(T.ArrayType(_STEP)).alias("above"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    groups = to_groups(last).select(F.col("row.tree").alias("tree"), F.col("proof").alias("above"), "root")
    named = subroots.select(F.col("tree").alias("of"), F.col("digest").alias("subroot"))
    down = groups.join(named, F.col("tree").eqNullSafe(F.col("of"))).select("tree", "above", "subroot", "root")
    new = [F.col(c).alias(prefix + c) for c in ("subroot", "root", "proof")]
    return to_leaves(down).select("row.*", *new)
