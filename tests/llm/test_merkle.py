"""Manifest and proofs against a plain tree built in memory."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from courtcast.llm import merkle, queries

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _hash("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def _expected(rows: list[tuple]) -> list[tuple]:
    trees = {}
    for source in sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((row for row in rows if row[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees[source] = own, _levels([_leaf(row) for row in own])
    top = _levels([levels[-1][0] for _, levels in trees.values()])
    found = []
    for tree, (own, levels) in enumerate(trees.values()):
        for place, row in enumerate(own):
            text = row[4] and row[4].translate({i: i + 32 for i in range(65, 91)})
            altered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
            node, siblings = _leaf((*row[:4], text)) if altered else _leaf(row), ""
            for steps, at in ((levels, place), (top, tree)):
                for level in steps[:-1]:
                    run = level[at // 16 * 16 : at // 16 * 16 + 16]
                    before, after = "".join(run[: at % 16]), "".join(run[at % 16 + 1 :])
                    node, siblings, at = _hash(before + node + after), siblings + before + after, at // 16
            root = top[-1][0]
            found.append((row[0], _leaf(row), levels[-1][0], root, _hash(siblings), node, node == root))
    return found


@pytest.mark.parametrize("block_levels", [1, 3])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK_ROWS", 16**block_levels)
    rows = [(i, "hot", "en", 3, f"Text {i} é") for i in range(300)]
    rows += [(i, f"source {i % 18}", None, None, None if i % 3 else "") for i in range(1000, 1040)]
    rows += [(7, None, "de", 1, "No source"), (None, "hot", "en", 1, "No id"), (5, "hot", "en", 3, "Text 5 é"), rows[9], rows[9]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(row) for row in queries.dataset_manifest(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(_expected(rows), key=str)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "a", "x", "clash")], "doc_id long, source string, leaf string, root string")
    (row,) = merkle.with_proofs(one, "source", "doc_id").collect()
    assert (row.root, row.subroot, row.proof) == ("x", "x", [])
    assert merkle.with_proofs(one.where("false"), "source", "doc_id").count() == 0


def test_a_block_fetches_only_what_it_cannot_derive():
    assert merkle.missing_nodes(0, 15, 16) == []
    assert merkle.missing_nodes(16, 31, 40) == [(1, 0), (1, 2)]
    assert merkle.missing_nodes(3, 4, 6) == [(0, 0), (0, 1), (0, 2), (0, 5)]


def test_proof_leads_to_the_root(spark):
    rows = spark.range(40).select("id", F.lit("a").alias("source"), merkle.row_hash(F.col("id")).alias("leaf"))
    proven = merkle.with_proofs(rows, "source", "id")
    assert proven.where(merkle.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
