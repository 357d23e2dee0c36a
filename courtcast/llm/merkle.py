"""Merkle manifest of a dataset: one hash that stands for all rows, and a proof for each of them.

Every group of rows (say, a source) has a tree over its rows' hashes, and one tree on top joins the
groups' roots. Up to 16 neighbours make a run, whose hashes together are hashed to the node above.
A row's proof holds the other members of its run on every level, from which anyone can work out the
root again.

Proofs are made for blocks of 4096 neighbouring rows at a time. A block works out which nodes outside
it all its proofs need together, gets each of them once, derives the nodes above its own rows, and
writes out its rows' proofs from these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.shipping import ship_package
from courtcast.operators.ordering import positions
from courtcast.session import materialize

FAN_OUT = 16
BLOCK_LEVELS = 3
BLOCK_ROWS = FAN_OUT**BLOCK_LEVELS
TOP = -1  # number of the tree over the groups' roots
PROOF = "array<struct<before: string, after: string>>"


def row_hash(*columns: Column) -> Column:
    """SHA-256 of a row: every value as its number of UTF-8 bytes, a colon and the value, a null as ``-``."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's hash and its proof."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def height(n_leaves: int) -> int:
    """Levels above the leaves: none for a single leaf, which is its own root."""
    levels = 0
    while n_leaves > 1:
        n_leaves = -(-n_leaves // FAN_OUT)
        levels += 1
    return levels


def missing_nodes(first: int, last: int, n_leaves: int) -> list[tuple[int, int]]:
    """The fewest nodes, as (level, index), that proofs for the leaves ``first`` to ``last`` need from elsewhere."""
    found = []
    for level in range(height(n_leaves)):
        on_level = -(-n_leaves // FAN_OUT**level)
        run_start, run_end = first - first % FAN_OUT, min(last - last % FAN_OUT + FAN_OUT, on_level)
        found += [(level, i) for i in (*range(run_start, first), *range(last + 1, run_end))]
        first, last = first // FAN_OUT, last // FAN_OUT
    return found


def _hash_of(members: Sequence[str]) -> str:
    return hashlib.sha256("".join(members).encode()).hexdigest()


def ancestor(leaves: Sequence[str], levels: int) -> str:
    """The node ``levels`` above the leaves of one subtree."""
    for _ in range(levels):
        leaves = [_hash_of(leaves[i : i + FAN_OUT]) for i in range(0, len(leaves), FAN_OUT)]
    (node,) = leaves
    return node


class Block:
    """Neighbouring leaves of one tree, with the nodes that complete their runs on every level."""

    def __init__(self, leaves: Sequence[str], first: int, n_leaves: int, others: dict[tuple[int, int], str]) -> None:
        self._levels: list[dict[int, tuple[str, str]]] = []
        nodes = dict(enumerate(leaves, first))
        for level in range(height(n_leaves)):
            nodes |= {i: node for (its_level, i), node in others.items() if its_level == level}
            above, around = {}, {}
            for run in {i // FAN_OUT for i in nodes}:
                members = [nodes[i] for i in range(run * FAN_OUT, (run + 1) * FAN_OUT) if i in nodes]
                above[run] = _hash_of(members)
                for k in range(len(members)):
                    around[run * FAN_OUT + k] = ("".join(members[:k]), "".join(members[k + 1 :]))
            self._levels.append(around)
            nodes = above
        (self.root,) = nodes.values()

    def proof(self, leaf: int) -> list[tuple[str, str]]:
        """The hashes before and after the leaf's node in its run, on every level."""
        return [around[leaf // FAN_OUT**level] for level, around in enumerate(self._levels)]


def _tree(nodes: DataFrame, level: int, n_most: int) -> tuple[DataFrame, DataFrame]:
    """All nodes from a level up, and every tree's root.

    ``nodes`` are those of the level, as ``tree``, ``height``, ``index`` and ``node``, and the roots of
    trees that end below it. The largest tree has ``n_most`` leaves.
    """
    members = F.transform(F.array_sort(F.collect_list(F.struct("index", "node"))), lambda member: member["node"])
    found, roots = [], [nodes.where(F.col("height") <= level)]
    for at in range(level, max(level, height(n_most)) + 1):
        found.append(nodes.select("tree", F.lit(at).alias("level"), "index", "node"))
        runs = nodes.where(F.col("height") > at).groupBy("tree", "height", F.expr(f"index div {FAN_OUT}").alias("index"))
        nodes = runs.agg(F.sha2(F.array_join(members, ""), 256).alias("node"))
        roots.append(nodes.where(F.col("height") == at + 1))
    return reduce(DataFrame.unionByName, found), reduce(DataFrame.unionByName, roots).select("tree", "node")


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add each row's ``subroot`` (its group's root), the dataset's ``root`` and its ``proof``.

    ``leaf`` holds the rows' hashes, as from :func:`row_hash`. A group's rows follow ``order``, rows
    that are equal in it their hashes, and groups follow their names' UTF-8 bytes; nulls come first.
    ``proof`` lists, from the rows up to the root, the joined hashes ``before`` and ``after`` the node
    in its run; :func:`folded` works out the root from it. Columns already named like these are replaced.

    Groups of any size are spread over blocks, and none is gathered in one task.
    """
    ship_package(rows.sparkSession)
    rows = rows.drop("subroot", "root", "proof")
    columns = rows.columns
    rows = materialize(rows)  # sorting reads its input twice, which may be large texts that are being hashed
    placed = materialize(positions(rows, [group], [F.col(order).asc_nulls_first(), F.col(leaf).asc()], "_place"))
    sizes = placed.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    trees = materialize(positions(sizes, [], [F.col(group).asc_nulls_first()], "_tree"))
    n_trees, n_most = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("_n"), F.lit(0))).first()
    named = trees.select(F.col(group).alias("_group"), (F.col("_tree") - 1).alias("_tree"), "_n")
    numbered = placed.join(named, placed[group].eqNullSafe(named["_group"])).drop("_group")
    numbered = numbered.withColumn("_place", F.col("_place") - 1).withColumn("_block", F.expr(f"_place div {BLOCK_ROWS}"))

    def block_node(block: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        tree, index, levels = (block.column(name)[0].as_py() for name in ("_tree", "_block", "_n"))
        levels = height(levels)
        node = ancestor(block.column(leaf).to_pylist(), min(levels, BLOCK_LEVELS))
        return pa.table({"tree": [tree], "height": pa.array([levels], pa.int32()), "index": [index], "node": [node]})

    by_block = numbered.select("_tree", "_block", "_place", "_n", leaf).groupBy("_tree", "_block")
    block_nodes = materialize(by_block.applyInArrow(block_node, "tree long, height int, index long, node string"))
    lower, roots = _tree(block_nodes, BLOCK_LEVELS, n_most)
    top_leaves = roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(height(n_trees)).alias("height"), F.col("tree").alias("index"), "node")
    upper, _ = _tree(materialize(top_leaves), 0, n_trees)

    def needed(tree, block, n):
        first = block * BLOCK_ROWS
        own = missing_nodes(first, min(first + BLOCK_ROWS, n) - 1, n)
        return [(tree, *node) for node in own] + [(TOP, *node) for node in missing_nodes(tree, tree, n_trees)]

    needs = F.udf(needed, "array<struct<tree: long, level: int, index: long>>")("_tree", "_block", "_n")
    blocks = named.select("_tree", "_n", F.explode(F.expr(f"sequence(0L, (_n - 1) div {BLOCK_ROWS})")).alias("_block"))
    wanted = blocks.select(F.col("_tree").alias("for_tree"), F.col("_block").alias("for_block"), F.explode(needs).alias("at"))
    fetched = wanted.select("for_tree", "for_block", "at.*").join(lower.unionByName(upper), ["tree", "level", "index"])

    def proven(block: pa.Table, others: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        tree, n, first = (block.column(name)[0].as_py() for name in ("_tree", "_n", "_place"))
        nodes = {(r["tree"] == TOP, r["level"], r["index"]): r["node"] for r in others.to_pylist()}
        inner, outer = ({key[1:]: node for key, node in nodes.items() if key[0] == top} for top in (False, True))
        own = Block(block.column(leaf).to_pylist(), first, n, inner)
        top = Block([own.root], tree, n_trees, outer)
        proofs = [own.proof(i) + top.proof(tree) for i in range(first, first + len(block))]
        before, after = ([run[side] for proof in proofs for run in proof] for side in (0, 1))
        runs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        ends = pa.array([i * len(proofs[0]) for i in range(len(proofs) + 1)], pa.int32())
        roots_ = [pa.array([root] * len(block)) for root in (own.root, top.root)]
        proof_lists = pa.ListArray.from_arrays(ends, runs)
        return pa.table([*block.select(columns).columns, *roots_, proof_lists], names=[*columns, "subroot", "root", "proof"])

    types = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    by_block = numbered.groupBy("_tree", "_block").cogroup(fetched.groupBy("for_tree", "for_block"))
    return by_block.applyInArrow(proven, f"{types}, subroot string, root string, proof {PROOF}")
