"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints link where they differ in few bits. Comparing all pairs is out of reach, so pairs meet
only if they agree in two of five parts of the fingerprint; three differing bits always leave two
parts equal, so no link is lost. Those that meet are compared by their distances to reference
fingerprints: by the triangle inequality, a pair whose distances to any reference differ by more than
the limit can't be linked. Survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.shipping import ship_package
from courtcast.llm.texts import shingles, text_blocks, xxh64
from courtcast.operators.components import connected_components
from courtcast.session import fresh_path, materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
N_REFERENCES = 16
CELL_ROWS = 4096

REFERENCES = np.random.default_rng(11).integers(0, 2**64, N_REFERENCES, dtype=np.uint64)


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row's hashes, the 64-bit number whose bits are set in over half of them."""
    result = np.zeros(len(offsets) - 1, dtype=np.uint64)
    sizes = np.diff(offsets)
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 16), side="right")) - 1)
        sums = np.zeros((last - first, 64), dtype=np.int64)
        filled = np.flatnonzero(sizes[first:last])
        for start in range(int(offsets[first]), int(offsets[last]), 1 << 18):  # one long row comes in parts
            part = hashes[start : min(start + (1 << 18), int(offsets[last]))]
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            if last - first == 1:
                sums[0] += bits.sum(axis=0, dtype=np.int64)
            else:
                sums[filled] = np.add.reduceat(bits, offsets[first:last][filled] - start, axis=0, dtype=np.int32)
        ones = np.packbits(2 * sums > sizes[first:last, None], axis=1, bitorder="little")
        result[first:last] = ones.view("<u8").ravel()
        first = last
    return result


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, the SimHash of the whole text as a long; zero for null texts and those without words.

    Each run of ``words`` words counts once for every time it occurs, hashed by XXH64.
    """
    ship_package(docs.sparkSession)

    def fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = []
            for _, data, offsets in text_blocks(column):
                joined, starts, ends, runs = shingles(data, offsets, words)
                found.append(majority_bits(xxh64(joined, starts, ends), np.concatenate([[0], np.cumsum(runs)])))
            yield pa.array(np.concatenate(found or [np.empty(0, np.uint64)]).view(np.int64))

    return docs.withColumn("fingerprint", F.arrow_udf(fingerprints, "long")(F.col(text)))


def link_cell(prints: np.ndarray, distances: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the fingerprints in a cell, the position of one that stands for all it links to.

    ``distances`` holds their distances to the references. Each new member of a group is compared
    only with fingerprints that aren't in a group yet, so a dense group takes few comparisons.
    """
    stands_for = np.arange(len(prints))
    left = np.argsort(distances[:, 0], kind="stable")
    while len(left) > 1:
        first, left = left[0], left[1:]
        group = [first]
        while group and len(left):
            member = group.pop()
            own = distances[member]
            span = np.searchsorted(distances[left, 0], [own[0] - max_bits, own[0] + max_bits + 1])
            near = np.arange(*span)
            near = near[np.abs(distances[left[near]] - own).max(axis=1, initial=0) <= max_bits]
            near = near[np.bitwise_count(prints[left[near]] ^ prints[member]) <= max_bits]
            stands_for[left[near]] = first
            group.extend(left[near])
            left = np.delete(left, near)
    return stands_for


def _link_cells(max_bits: int):
    def linked(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        distances = np.bitwise_count(prints[:, None] ^ REFERENCES[None, :]).astype(np.int16)
        edges = np.concatenate([[0], np.flatnonzero(np.diff(cells)) + 1, [len(cells)]])
        stands_for = np.arange(len(cells))
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                stands_for[a:b] = a + link_cell(prints[a:b], distances[a:b], max_bits)
        moved = np.flatnonzero(stands_for != np.arange(len(cells)))
        ends = [pa.array(prints[i].view(np.int64)) for i in (moved, stands_for[moved])]
        return pa.RecordBatch.from_arrays(ends, ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by cell; a cell that the end of a batch cuts waits for the next batch."""
        cells, prints = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        for batch in batches:
            cells = np.concatenate([cells, batch.column("cell").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            yield linked(cells[:whole], prints[:whole])
            cells, prints = cells[whole:], prints[whole:]
        yield linked(cells, prints)

    return link


def _cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """Fingerprints by the cells in which they meet; no cell has over about ``2 * CELL_ROWS`` of them.

    Up to ``max_bits`` differing bits leave two of ``max_bits + 2`` parts equal, hence a key for each
    two parts. Fingerprints that share a key with very many others are dealt into chunks, and each two
    chunks are a cell of their own.
    """
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    parts = [
        F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])
    ]
    keys = [F.xxhash64(F.lit(i), *two) for i, two in enumerate(combinations(parts, 2))]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    chunks = F.ceil(F.col("count") / CELL_ROWS)
    chunk = F.pmod(F.xxhash64("fingerprint"), chunks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1))
    return (
        keyed.join(shared, "key")
        .select("fingerprint", "key", chunk.alias("chunk"), other.alias("other"))
        .select("fingerprint", F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("cell"))
    )


def _grouped(docs: DataFrame, text: str, words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The documents' other columns with their fingerprints, and each distinct fingerprint with its group's ``root``."""
    others = [c for c in docs.columns if c != text]
    prints = materialize(with_fingerprint(docs, text, words).select(*others, "fingerprint"))
    distinct = prints.select("fingerprint").distinct()
    cells = _cells(distinct, max_bits).repartition("cell").sortWithinPartitions("cell")
    roots = connected_components(cells.mapInArrow(_link_cells(max_bits), "a long, b long"))
    members = distinct.join(roots.withColumnRenamed("a", "fingerprint"), "fingerprint", "left")
    return prints, members.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (a long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits. ``component_id``
    is the smallest doc_id that can be reached over links, the document's own included; it is null
    if none of them has an id. Null texts and texts without words have fingerprint zero. Repeated
    rows stay repeated.
    """
    prints, members = _grouped(docs.select("doc_id", text), text, words, max_bits)
    members = members.join(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "fingerprint")
    # Written, so that the join below reads it apart from ``members`` and can split a very large group.
    lowest = materialize(members.groupBy("root").agg(F.min("lowest").alias("component_id")))
    return prints.join(members.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each near-duplicate group, with all its columns: one with the smallest id.

    Ids may be missing or repeated, so rows get keys of their own, which a written copy keeps stable.
    """
    path = fresh_path(docs.sparkSession, "documents-by-row")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    keyed = docs.sparkSession.read.parquet(path)
    prints, members = _grouped(keyed.select("doc_id", "_row", "text"), "text", words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "_row"))
    by_print = prints.groupBy("fingerprint").agg(first.alias("first"))
    kept = by_print.join(members, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    return keyed.join(kept.select("first._row"), "_row", "left_semi").select(*docs.columns)
