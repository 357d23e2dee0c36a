"""Extracts the main text of web pages with boosted trees over their blocks.

Boosted trees judge every block and text run by itself: does it hold main text? Alone, these verdicts
can contradict each other, as when a menu is out but a link in it is in. The page's verdicts are
therefore chosen together, as the most likely ones in which a block holds main text exactly if
something in it does.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm.html_outline import Blocks, Outline
from courtcast.llm.sample_pages import MARK, PageWriter
from courtcast.llm.shipping import ship_package
from courtcast.session import fresh_path

SAMPLE_PAGES = 1200  # invented pages to train on, whatever the corpus
PAGES_AT_A_TIME = 64


class BlockTrees(NamedTuple):
    """Trees as flat arrays: each node's feature, threshold, children and value. A leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))[:, None]
        at = np.repeat(self.roots[None, :], len(features), axis=0)
        for _ in range(self.depth):
            at = np.where(features[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 2 * self.value[at].sum(axis=1)


def consistent(blocks: Blocks, log_odds: np.ndarray) -> np.ndarray:
    """The most likely choice of nodes in which a block is chosen exactly if something in it is.

    A node's gain is the best sum of log odds that it can add together with what lies in it. Text runs
    can stand alone; a block needs at least one chosen part, if need be the one that costs least.
    """
    n, parent = len(log_odds), blocks.parent
    is_run = np.array([bool(text) for text in blocks.texts])
    gain = np.where(is_run, log_odds, -np.inf)
    added, best_part = np.zeros(n), np.full(n, -np.inf)
    for nodes in blocks.levels[:0:-1]:
        inner = nodes[~is_run[nodes]]
        gain[inner] = log_odds[inner] + np.where(best_part[inner] > 0, added[inner], best_part[inner])
        np.add.at(added, parent[nodes], np.maximum(gain[nodes], 0))
        np.maximum.at(best_part, parent[nodes], gain[nodes])
    chosen = np.zeros(n, dtype=bool)
    pages = blocks.levels[0]
    chosen[pages] = best_part[pages] > 0
    for nodes in blocks.levels[1:]:
        of = parent[nodes]
        forced = (best_part[of] <= 0) & (gain[nodes] == best_part[of])
        chosen[nodes] = chosen[of] & (forced | (gain[nodes] > 0))
    return chosen


def main_texts(trees: BlockTrees, pages: Sequence[str | None]) -> list[str]:
    """The main text of some pages; empty where there is none."""
    blocks = Blocks([Outline(html) for html in pages])
    chosen = consistent(blocks, trees.log_odds(blocks.features()))
    found: list[list[str]] = [[] for _ in pages]
    for node in np.flatnonzero(chosen):
        if blocks.texts[node]:
            found[blocks.page[node]].append(blocks.texts[node])
    return [" ".join(runs) for runs in found]


def labelled_blocks(seeds: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all blocks with text in invented pages, and whether they hold main text."""
    pages = [Outline(PageWriter(seed).write()) for seed in seeds]
    main = np.array([MARK in text for page in pages for text in page.texts])
    for page in pages:
        page.texts = [text.replace(MARK, "") for text in page.texts]
    blocks = Blocks(pages)
    has_text = blocks.sums(np.array([bool(text) for text in blocks.texts])) > 0
    return blocks.features()[has_text], (blocks.sums(main) > 0)[has_text]


def train_block_trees(spark: SparkSession, pages: int = SAMPLE_PAGES, trees: int = 20, depth: int = 5) -> BlockTrees:
    """Fit boosted trees to the blocks of ``pages`` invented pages."""
    ship_package(spark)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch.column("id").to_pylist()
            for first in range(0, len(seeds), PAGES_AT_A_TIME):
                features, main = labelled_blocks(seeds[first : first + PAGES_AT_A_TIME])
                yield pa.RecordBatch.from_arrays([pa.array(list(features)), pa.array(main.astype(float))], ["features", "label"])

    rows = spark.range(0, pages, 1, 4).mapInArrow(sampled, "features array<double>, label double")
    rows = rows.select(array_to_vector("features").alias("features"), "label").cache()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7).fit(rows)
    rows.unpersist()
    return _tables(spark, model, depth)


def _tables(spark: SparkSession, model, depth: int) -> BlockTrees:
    """The trees of a fitted ensemble, read from its saved form."""
    path = fresh_path(spark, "block-trees")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").toPandas()
    weights = np.array(model.treeWeights)
    first = np.searchsorted(nodes["treeID"], np.arange(len(weights)))
    own = np.arange(len(nodes))
    start = first[nodes["treeID"]]
    left, right = (np.where(nodes[side] < 0, own, start + nodes[side]) for side in ("leftChild", "rightChild"))
    splits = nodes["split"]
    feature = np.array([max(split["featureIndex"], 0) for split in splits])
    threshold = np.array([split["leftCategoriesOrThreshold"][0] if len(split["leftCategoriesOrThreshold"]) else 0.0 for split in splits])
    return BlockTrees(first, feature, threshold, left, right, nodes["prediction"].to_numpy() * weights[nodes["treeID"]], depth)


def with_main_text(pages: DataFrame, trees: BlockTrees, html: str = "html", text: str = "text") -> DataFrame:
    """Add the whole page's main text: its article without menus, notices, adverts, comments and the like.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by one. Null and empty pages, and those without main text, give an empty text. A column
    already named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)

    def extracted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found: list[str] = []
            for first in range(0, len(column), PAGES_AT_A_TIME):
                found += main_texts(trees, column.slice(first, PAGES_AT_A_TIME).to_pylist())
            yield pa.array(found, pa.string())

    return pages.withColumn(text, F.arrow_udf(extracted, "string").asNondeterministic()(html))
