"""Exact top-k search by inner product, with the threshold algorithm over sorted lists.

Every block of vectors is sorted once along each dimension. A query walks all lists from its better
end, scores each vector it meets in full, and stops once no unseen vector can reach its k-th best
score: such a vector lies deeper in every list, so the lists' current values bound its score.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.llm.shipping import ship_package

SCALE = 256
FIRST_DEPTH = 32
BLOCK_ROWS = 8192
_PACKED = "ids binary, dims int, vectors binary"


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the vector as whole numbers, floor(scale * x); drops vectors that are null or
    hold null or non-finite components, and rows without an id."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x * scale)).alias("vector")
    )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors as one row each; shorter vectors are filled with zeros."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            lists = part.column("vector")
            sizes = lists.value_lengths().to_numpy()
            vectors = np.zeros((len(sizes), max(1, sizes.max())), dtype="<i8")
            vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
            ids = part.column("vec_id").to_numpy().astype("<i8")
            columns = [pa.array([ids.tobytes()]), pa.array([vectors.shape[1]], pa.int32()), pa.array([vectors.tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "dims", "vectors"])


class SortedLists:
    """A block of vectors with the order of its rows along every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.ascontiguousarray(np.argsort(self.vectors, axis=0, kind="stable").T)

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best rows, ties to the smaller id."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        weights = query[used]
        seen = np.zeros(n, dtype=bool)
        rows, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        depth, step = 0, FIRST_DEPTH
        while not seen.all():
            if len(used):
                end = min(depth + step, n)
                ranks = np.where(weights[:, None] > 0, n - 1 - np.arange(depth, end), np.arange(depth, end))
                met = self.order[used[:, None], ranks]
                bound = int(weights @ self.vectors[met[:, -1], used])
            else:  # every score is zero
                end, met, bound = n, np.arange(n), 0
            new = np.zeros(n, dtype=bool)
            new[met.ravel()] = True
            new &= ~seen
            seen |= new
            new = np.flatnonzero(new)
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            if end == n or (len(rows) == k and scores[-1] > bound):
                break
            depth, step = end, step * 2
        return rows, scores


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5, scale: int = SCALE) -> DataFrame:
    """For each query, the ``k`` rows with the highest inner product, other than the query's own row.

    Both inputs have ``vec_id`` and ``embedding``; see :func:`whole_vectors` for what takes part.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller vec_id, and
    queries with fewer than ``k`` other rows get them all. Equal query rows are one query, and only one
    of them is its own row: a copy can be found. Rows that share an id but not the vector are queries of
    their own. Blocks of queries meet blocks of rows, so no task holds more than one of each, and only
    ``k`` + 1 rows per query and block are shuffled.
    """
    ship_package(rows.sparkSession)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, query_ids = (np.frombuffer(pair[c], dtype="<i8") for c in ("ids", "query_ids"))
                dims = max(pair["dims"], pair["query_dims"])
                vectors, queries_ = np.zeros((len(ids), dims), np.int64), np.zeros((len(query_ids), dims), np.int64)
                vectors[:, : pair["dims"]] = np.frombuffer(pair["vectors"], dtype="<i8").reshape(len(ids), -1)
                queries_[:, : pair["query_dims"]] = np.frombuffer(pair["query_vectors"], "<i8").reshape(len(query_ids), -1)
                lists = SortedLists(ids, vectors)
                for query_id, query in zip(query_ids, queries_):
                    found, scores = lists.top(query, k + 1)
                    own = (lists.ids[found] == query_id) & (lists.vectors[found] == query).all(axis=1)
                    digest = hashlib.blake2b(np.trim_zeros(query, "b").tobytes(), digest_size=8).digest()
                    query_key = int.from_bytes(digest, "little", signed=True)
                    same = [np.full(len(found), value) for value in (query_id, query_key)]
                    columns = [pa.array(values) for values in (*same, lists.ids[found], scores, own)]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "_query", "vec_id", "score", "_own"])

    row_blocks = whole_vectors(rows, scale).mapInArrow(_packed, _PACKED)
    distinct = whole_vectors(queries, scale).distinct()
    query_blocks = distinct.coalesce(1 + queries.rdd.getNumPartitions() // 50).mapInArrow(_packed, _PACKED)
    pairs = row_blocks.crossJoin(query_blocks.toDF("query_ids", "query_dims", "query_vectors"))
    of_query = Window.partitionBy("query_id", "_query")
    best = of_query.orderBy(F.desc("score"), "vec_id", F.desc("_own"))
    own_place = F.min(F.when(F.col("_own"), F.col("_place"))).over(of_query)
    return (
        pairs.mapInArrow(searched, "query_id long, _query long, vec_id long, score long, _own boolean")
        .withColumn("_place", F.row_number().over(best))
        .where(F.col("_place") <= k + 1)
        .withColumn("_own_place", F.coalesce(own_place, F.lit(k + 1)))
        .where(F.col("_place") != F.col("_own_place"))
        .withColumn("rank", F.col("_place") - (F.col("_place") > F.col("_own_place")).cast("int"))
        .select("query_id", "rank", "vec_id", "score")
    )
