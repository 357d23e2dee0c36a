"""Document quality by nearest-neighbour voting among labelled latent-semantic vectors.

A document's terms are its words, by hash, and three-character sequences of character classes. A word
that repeats the word before it has a class of its own, so runs of repetition have their own terms. Term counts are
weighted by TF-IDF and projected on the leading singular vectors of a labelled sample. The sample's
vectors and labels, a few hundred kilobytes, travel to every task. Each document is compared with all
of them by one matrix product per block of documents, and its nearest neighbours vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.labelled import labelled_sample
from courtcast.llm.shipping import ship_package
from courtcast.llm.texts import Words, text_blocks

SAMPLE_SIZE = 4000
DIMENSIONS = 32
NEIGHBOURS = 15
SHARPNESS = 8  # votes count by cosine to this power
NO_EVIDENCE = 0.5

N_CLASSES = 16
N_SEQUENCES = N_CLASSES**3
N_WORDS = 4096  # hashes
N_TERMS = N_SEQUENCES + N_WORDS
_REPEATED = 15


def _character_classes() -> np.ndarray:
    classes = np.full(256, 13, dtype=np.int32)  # other punctuation
    classes[ord("a") : ord("z") + 1] = 0
    classes[ord("A") : ord("Z") + 1] = 1
    classes[ord("0") : ord("9") + 1] = 2
    classes[[9, 11, 12, 13, 32]] = 3
    classes[10] = 4
    classes[[ord(c) for c in ".,"]] = 5
    for i, c in enumerate("!%$&*#|"):
        classes[ord(c)] = 6 + i
    classes[128:] = 14
    return classes


CLASSES = _character_classes()


def _repeats(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which bytes belong to a word with the length, first, middle and last byte of the word before it."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = data > 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    if len(starts) < 2:
        return np.zeros(len(data), dtype=bool)
    length = ends - starts
    key = data[starts].astype(np.int64) | data[starts + length // 2].astype(np.int64) << 8
    key |= data[ends - 1].astype(np.int64) << 16 | length << 24
    again = np.flatnonzero(key[1:] == key[:-1]) + 1
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts[again]] += 1
    edges[ends[again]] -= 1
    return np.cumsum(edges[:-1], dtype=np.int8).astype(bool)


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Documents x terms: how often each sequence of three character classes and each word occurs."""
    n = len(offsets) - 1
    words = Words(data, offsets)
    places = [words.row * N_TERMS + N_SEQUENCES + (words.hashes % np.uint64(N_WORDS)).astype(np.int64)]
    if len(data) > 2:
        classes = CLASSES[data]
        classes[_repeats(data, offsets)] = _REPEATED
        terms = (classes[:-2] * N_CLASSES + classes[1:-1]) * N_CLASSES + classes[2:]
        row = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
        whole = row[:-2] == row[2:]
        places.append(row[:-2][whole] * N_TERMS + terms[whole])
    counts = np.bincount(np.concatenate(places), minlength=n * N_TERMS)
    return counts.reshape(n, N_TERMS).astype(np.float32)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors in which words and sequences have the same length."""
    rows = np.log1p(counts, dtype=np.float32)
    rows *= idf
    for part in (rows[:, :N_SEQUENCES], rows[:, N_SEQUENCES:]):
        part /= np.maximum(np.sqrt(np.einsum("ij,ij->i", part, part)), 1e-9)[:, None]
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _blocks_of_rows(data: np.ndarray, offsets: np.ndarray, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keep the dense documents x terms table small where texts are short."""
    for i in range(0, len(offsets) - 1, rows):
        part = offsets[i : i + rows + 1]
        yield data[part[0] : part[-1]], part - part[0]


@dataclass
class QualityModel:
    """Inverse document frequencies, the projection, and the labelled vectors that vote."""

    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> QualityModel:
        idf = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)).astype(np.float32) + 1
        weighted = _weighted(counts, idf)
        rng = np.random.default_rng(7)
        basis = rng.standard_normal((counts.shape[1], dimensions + 16)).astype(np.float32)
        for _ in range(6):  # subspace iteration towards the leading right singular vectors
            basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
        _, _, leading = np.linalg.svd(weighted @ basis, full_matrices=False)
        projection = (basis @ leading.T)[:, :dimensions]
        return cls(idf, projection, _unit(weighted @ projection), labels.astype(np.float32))

    def score(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(counts), NO_EVIDENCE)
        cosine = _unit(_weighted(counts, self.idf) @ self.projection) @ self.vectors.T
        k = min(neighbours, len(self.labels))
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0).astype(np.float64) ** SHARPNESS
        total = weight.sum(axis=1)
        votes = (weight * self.labels[nearest]).sum(axis=1)
        return np.where(total > 1e-9, np.clip(votes / np.maximum(total, 1e-9), 0, 1), NO_EVIDENCE)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> QualityModel:
    """Learn from at most ``sample_size`` labelled documents; executors count their terms."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, data, offsets in text_blocks(batch.column("text")):
                for part in _blocks_of_rows(data, offsets):
                    rows += [r.tobytes() for r in np.minimum(term_counts(*part), 65535).astype("<u2")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "counts"])

    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, "quality", sample_size).select("text", "label")
    rows = sorted(tuple(r) for r in sample.mapInArrow(counted, "label int, counts binary").collect())
    counts = np.frombuffer(b"".join(r[1] for r in rows), dtype="<u2").reshape(len(rows), N_TERMS)
    return QualityModel.fit(counts, np.array([r[0] for r in rows], dtype=np.float32))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1: how likely the whole text is a good one.

    Null texts count as empty. A text too short for any term, or a model without examples, gets 0.5
    or what its neighbours say of texts as short. A column already named ``score`` is replaced.
    """

    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [
                model.score(term_counts(*part))
                for _, data, offsets in text_blocks(column)
                for part in _blocks_of_rows(data, offsets)
            ]
            yield pa.array(np.concatenate(found) if found else np.empty(0), pa.float64())

    ship_package(docs.sparkSession)
    # Non-deterministic for the optimiser only: a later filter on the score then reuses it.
    return docs.withColumn(score, F.arrow_udf(scores, "double").asNondeterministic()(F.col(text)))
