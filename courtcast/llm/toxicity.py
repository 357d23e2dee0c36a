"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

The vectors hold every word of the text. Beginnings of words that a bounded labelled sample shows to be
typical of toxic texts are terms too. A term weighs more the more its texts differ from the rest in their
share of toxic ones, so a few insults aren't lost among ordinary words. Each text is compared with every
labelled example that shares a term with it. Neighbours vote by distance, and the votes are calibrated
on the examples themselves, each left out in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.labelled import labelled_sample
from courtcast.llm.shipping import ship_package
from courtcast.llm.texts import Words, text_blocks
from courtcast.session import materialize

SAMPLE_SIZE = 20_000
MAX_BEGINNINGS = 2048
MIN_CHI_SQUARE = 20.0
MIN_ODDS = 8.0
NEIGHBOURS = 15
BEGINNINGS = (5, 6, 8)  # bytes
FREQUENT = 1 / 16  # share of examples from which a term's weights lie in a dense table
BATCH_ROWS = 64
BATCH_POSTINGS = 1 << 21


def beginnings(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the beginnings of longer words."""
    found = [(row, term + np.uint64(size)) for size in BEGINNINGS for row, term in [words.beginnings(size)]]
    return np.concatenate([row for row, _ in found]), np.concatenate([term for _, term in found]).view(np.int64)


def text_terms(data: np.ndarray, offsets: np.ndarray, typical: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every distinct word, and of the beginnings that ``typical`` lists, by row."""
    words = Words(data, offsets)
    row, term = beginnings(words)
    listed = np.isin(term, typical)
    rows = np.concatenate([words.row, row[listed]])
    terms = np.concatenate([words.hashes.view(np.int64), term[listed]])
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
    at = np.flatnonzero(first)
    return rows[at], terms[at], np.diff(np.append(at, len(rows)))


class ExampleIndex:
    """Unit vectors by term: lists of rows with their weights, and a dense table of the frequent terms."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int, n_terms: int) -> None:
        order = np.argsort(terms, kind="stable")
        self.rows = rows[order].astype(np.min_scalar_type(n_rows))
        self.weights = weights[order].astype(np.float32)
        self.edges = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=n_terms))])
        self.n_rows = n_rows

    @cached_property
    def place(self) -> np.ndarray:
        """Each term's row in the dense table, or -1."""
        frequent = np.diff(self.edges) > FREQUENT * self.n_rows
        return np.where(frequent, np.cumsum(frequent) - 1, -1)

    @cached_property
    def table(self) -> np.ndarray:
        frequent = np.flatnonzero(self.place >= 0)
        table = np.zeros((len(frequent), self.n_rows), dtype=np.float32)
        for row, term in zip(table, frequent):
            listed = slice(self.edges[term], self.edges[term + 1])
            row[self.rows[listed]] = self.weights[listed]
        return table

    def cosines(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """The cosine of each of ``n`` unit vectors with every row, to six digits."""
        dense = self.place[terms] >= 0
        queries = np.zeros((n, len(self.table)), dtype=np.float32)
        queries[rows[dense], self.place[terms[dense]]] = weights[dense]
        total = (queries @ self.table).astype(np.float64).ravel()
        rows, terms, weights = rows[~dense], terms[~dense], weights[~dense]
        size = self.edges[terms + 1] - self.edges[terms]
        part = np.cumsum(size) // BATCH_POSTINGS
        cuts = np.searchsorted(part, np.arange(part[-1] + 2)) if len(part) else ()
        for a, b in zip(cuts[:-1], cuts[1:]):
            n_posts = size[a:b]
            posts = np.repeat(self.edges[terms[a:b]] - np.cumsum(n_posts) + n_posts, n_posts) + np.arange(n_posts.sum())
            cells = np.repeat(rows[a:b] * self.n_rows, n_posts) + self.rows[posts]
            total += np.bincount(cells, np.repeat(weights[a:b], n_posts) * self.weights[posts], minlength=len(total))
        return total.round(6).reshape(n, self.n_rows)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows of highest positive cosine with a unit vector, ties to the smaller row."""
        return highest(self.cosines(np.zeros(len(terms), dtype=np.int64), terms, weights, 1)[0], k)


def highest(cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` places of the highest positive values, and the values; ties to the smaller place."""
    least = np.partition(cosines, len(cosines) - k)[len(cosines) - k] if len(cosines) > k else 0.0
    rows = np.flatnonzero((cosines >= least) & (cosines > 0))
    rows = rows[np.argsort(-cosines[rows], kind="stable")][:k]
    return rows, cosines[rows]


class Examples:
    """Labelled texts as vectors, and the weights of their terms."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> None:
        self.labels, self.ids, n = labels, ids, len(labels)
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        first = np.append(True, terms[1:] != terms[:-1])
        self.vocabulary, terms = terms[first], np.cumsum(first, dtype=np.int32) - np.int32(1)
        rows, counts = rows[order], counts[order]
        del order
        starts = np.flatnonzero(first)
        texts = np.diff(starts, append=len(terms))
        expected = texts * labels.mean()
        surprise = np.abs(np.add.reduceat(labels[rows], starts) - expected) / np.sqrt(expected + 1)
        self.importance = ((np.log((n + 1) / (texts + 1)) + 1) * np.maximum(surprise, 1)).astype(np.float32)
        self.unseen = np.float32(np.log(n + 1) + 1)  # importance of words that no example has
        weights = (1 + np.log(counts, dtype=np.float32)) * self.importance[terms]
        weights /= np.sqrt(np.bincount(rows, weights**2, minlength=n)).astype(np.float32)[rows]
        self.index = ExampleIndex(rows, terms, weights, n, len(self.vocabulary))

    def vectors(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
        """Rows, vocabulary positions and weights of unit vectors; words that no example has count in their length."""
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == terms
        weights = (1 + np.log(counts)) * np.where(known, self.importance[at], self.unseen)
        norms = np.sqrt(np.bincount(rows, weights**2, minlength=n))
        return rows[known], at[known], (weights / norms[rows])[known]


@dataclass
class ToxicityModel:
    """Labelled examples, which every executor keeps once, and the calibration of their votes."""

    typical: np.ndarray  # hashes of beginnings of words
    examples: Broadcast | None = None
    scale: tuple[float, float] = (1.0, 0.0)
    without_neighbours: float = 0.0  # share of toxic texts among all examples

    def votes(self, column: pa.Array, own_ids: np.ndarray | None = None) -> Iterator[tuple[int, float, np.ndarray]]:
        """For each text with neighbours, its place, the share of toxic ones, each weighted by its
        nearness, and the neighbours' ids. Examples with the text's own id don't count, where given."""
        if self.examples is None:
            return
        examples = self.examples.value
        for first, data, offsets in text_blocks(column):
            n = len(offsets) - 1
            rows, terms, weights = examples.vectors(*text_terms(data, offsets, self.typical), n)
            for start in range(0, n, BATCH_ROWS):
                size = min(BATCH_ROWS, n - start)
                a, b = np.searchsorted(rows, [start, start + size])
                batch = examples.index.cosines(rows[a:b] - start, terms[a:b], weights[a:b], size)
                for i, cosines in enumerate(batch, first + start):
                    if own_ids is not None:
                        cosines[examples.ids == own_ids[i]] = 0
                    near, cosine = highest(cosines, NEIGHBOURS)
                    nearness = 1 / (1.1 - np.minimum(cosine, 1))
                    if len(near):
                        share = (float(nearness @ examples.labels[near]) + 0.5) / (float(nearness.sum()) + 1)
                        yield i, share, examples.ids[near]

    def calibrated(self, vote: float) -> float:
        slope, shift = self.scale
        return float(1 / (1 + np.exp(-(slope * np.log(vote / (1 - vote)) + shift))))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton steps, drawn lightly to the identity."""
    slope, shift = 1.0, 0.0
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))
        gradient = np.array([(p - y) @ x + (slope - 1), (p - y).sum() + shift])
        v = p * (1 - p)
        curve = np.array([[v @ x**2 + 1, v @ x], [v @ x, v.sum() + 1]])
        step = np.linalg.solve(curve, gradient)
        slope, shift = slope - step[0], shift - step[1]
    return max(float(slope), 0.1), float(shift)


def _typical_beginnings(sample: DataFrame) -> np.ndarray:
    """Beginnings of words that are typical of toxic texts, by chi-square between them and the label."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for first, data, offsets in text_blocks(batch.column("text")):
                rows, terms = beginnings(Words(data, offsets))
                order = np.lexsort((rows, terms))
                rows, terms = rows[order], terms[order]
                once = np.ones(len(rows), dtype=bool)
                once[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
                found, slot = np.unique(terms[once], return_inverse=True)
                toxic = np.bincount(slot, labels[first + rows[once]], minlength=len(found)).astype(np.int64)
                total = np.bincount(slot, minlength=len(found))
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(toxic), pa.array(total)], ["term", "toxic", "n"])

    terms = sample.mapInArrow(counted, "term long, toxic long, n long").groupBy("term")
    sizes = sample.agg(F.sum("label").cast("double").alias("n_toxic"), F.count("label").cast("double").alias("n_all"))
    toxic, n, n_toxic, n_all = F.col("toxic"), F.col("n"), F.col("n_toxic"), F.col("n_all")
    clean = n_all - n_toxic
    chi_square = (
        n_all * F.pow(toxic * n_all - n * n_toxic, 2) / F.greatest(n * (n_all - n) * n_toxic * clean, F.lit(1.0))
    )
    odds = (toxic + 0.5) * (clean + 1) / ((n - toxic + 0.5) * (n_toxic + 1))
    best = (
        terms.agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .where("toxic > 1")
        .crossJoin(F.broadcast(sizes))
        .where((chi_square >= MIN_CHI_SQUARE) & (odds >= MIN_ODDS))
        .orderBy(chi_square.desc(), "term")
        .limit(MAX_BEGINNINGS)
        .select("term")
        .collect()
    )
    return np.array(sorted(r.term for r in best), dtype=np.int64)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> ToxicityModel:
    """Learn from at most ``sample_size`` labelled documents.

    Executors count terms and let the examples vote on each other. What reaches the driver is bounded
    by the distinct terms of the sample's texts.
    """
    ship_package(docs.sparkSession)
    sample = materialize(labelled_sample(docs, labels, "toxic", sample_size))
    model = ToxicityModel(_typical_beginnings(sample))
    typical = model.typical

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                rows, terms, counts = text_terms(data, offsets, typical)
                cuts = np.searchsorted(rows, np.arange(1, len(offsets) - 1))
                part = batch.slice(first, len(offsets) - 1)
                lists = [
                    pa.array([x.tobytes() for x in np.split(values, cuts)], pa.binary())
                    for values in (terms.astype("<i8"), counts.astype("<u4"))
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), *lists], ["doc_id", "label", "terms", "counts"]
                )

    rows = sample.select("doc_id", "label", "text").mapInArrow(
        examples, "doc_id long, label int, terms binary, counts binary"
    )
    found = rows.toArrow()  # a few large buffers, which the process gives back, unlike many small objects
    found = found.take(pc.sort_indices(found, [(name, "ascending") for name in found.column_names])).combine_chunks()
    labels = found.column("label").to_numpy().astype(np.float64)
    model.without_neighbours = (labels.sum() + 0.01) / (len(labels) + 1)
    n_terms = pc.binary_length(found.column("terms")).to_numpy() // 8
    if not n_terms.any():
        return model
    text_rows = np.repeat(np.arange(len(labels), dtype=np.min_scalar_type(len(labels))), n_terms)
    terms, counts = (
        np.frombuffer(found.column(name).chunk(0).buffers()[2], kind, len(text_rows))
        for name, kind in (("terms", "<i8"), ("counts", "<u4"))
    )
    counts = counts.astype(np.min_scalar_type(counts.max()))  # mostly one byte instead of four
    ids = found.column("doc_id").to_numpy()
    del found
    examples = Examples(text_rows, terms, counts, labels, ids)
    del text_rows, terms, counts
    model.examples = docs.sparkSession.sparkContext.broadcast(examples)

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = list(model.votes(batch.column("text"), batch.column("doc_id").to_numpy()))
            voted = batch.column("label").take(pa.array([i for i, _, _ in votes], pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([vote for _, vote, _ in votes], pa.float64()), voted], ["vote", "label"])

    judged = sample.select("doc_id", "label", "text").mapInArrow(left_out, "vote double, label int").collect()
    if judged:
        votes, voted = np.array(sorted(tuple(r) for r in judged)).T
        model.scale = fit_logistic(np.log(votes / (1 - votes)), voted)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1: how likely the whole text is toxic, and ``evidence``, the ids of
    the labelled examples nearest to it, nearest first.

    Null texts count as empty. A text that shares no term with any example has no evidence, and its
    score is the share of toxic examples. Columns already named ``score`` or ``evidence`` are replaced.
    """
    ship_package(docs.sparkSession)

    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = np.full(len(column), model.without_neighbours)
            evidence: list[np.ndarray | None] = [None] * len(column)
            for i, vote, nearest in model.votes(column):
                found[i], evidence[i] = model.calibrated(vote), nearest
            yield pa.StructArray.from_arrays(
                [pa.array(found), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"]
            )

    # Non-deterministic for the optimiser only: a later filter on the score then reuses it.
    judge = F.arrow_udf(scores, "score double, evidence array<long>").asNondeterministic()
    judged = docs.withColumn("_judged", judge(F.col(text)))
    return judged.withColumns({score: F.col("_judged.score"), "evidence": F.col("_judged.evidence")}).drop("_judged")
