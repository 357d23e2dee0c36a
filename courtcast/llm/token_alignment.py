"""Aligns two tokenizers' ids of the same text, and counts which ids of both end together.

Both id lists are turned into cumulative byte ends. The ends that both lists share cut the text into
groups, the smallest stretches that both tokenizers spell with whole tokens. The ids that end together
at a cut are linked; how often two ids are linked in the whole corpus says how well one stands for
the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.shipping import ship_package

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
KNOWN_WORDS = 250_000  # remembered by a worker process
TEXTS_TO_LEARN, TEXTS_TO_ALIGN, WORDS_AT_A_TIME = 512, 64, 2000
MOST_IDS = 100_000  # in either vocabulary
PAIR_BASE = MOST_IDS  # a pair of ids is one number
# How the byte-level tokenizer cuts a text before it merges bytes.
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "struct<n_a: long, n_b: long, n_groups: long, groups: string, links: array<long>>"


def shared_cuts(sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Where tokens of both lists end together, as rows of the number of tokens of either before the cut.

    ``sizes`` are the tokens' bytes, at least one each.
    """
    index_a = dict(zip(np.cumsum(sizes_a).tolist(), range(1, len(sizes_a) + 1)))
    index_b = dict(zip(np.cumsum(sizes_b).tolist(), range(1, len(sizes_b) + 1)))
    ends = sorted(index_a.keys() & index_b.keys())
    found = [map(index.__getitem__, ends) for index in (index_a, index_b)]
    return np.stack([np.fromiter(cuts, np.int64, len(ends)) for cuts in found], axis=1)


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 are their own bytes; the others follow from code point 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Spelling(NamedTuple):
    """Ids of a text in both vocabularies, as 32-bit numbers."""

    a: bytes
    b: bytes


NO_TOKENS = Spelling(b"", b"")


class BothTokenizers:
    """Tokenizes with both vocabularies and remembers words.

    No token of either reaches over a single space, so a text's ids are those of its words, unless
    white space stands at a word's end: what is next to it then matters.
    """

    def __init__(self, folder: str) -> None:
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as f:
            spec = json.load(f)
        special = {token["id"] for token in spec["added_tokens"]}
        byte_of = _byte_of_character()
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if i not in special}
        # Ids follow the order of merges, so they serve as ranks.
        encoding = tiktoken.Encoding("bytes", pat_str=_PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        model = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        self._encode_a, self._encode_b = encoding.encode_ordinary, model.encode
        self._spelled_a = {i: token for token, i in ranks.items()}
        self._spelled_b = {
            i: bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(len(model))
        }
        self.sizes_a, self.sizes_b = map(self._sizes, (self._spelled_a, self._spelled_b))
        self._words: dict[str, Spelling] = {}

    @staticmethod
    def _sizes(spelled: dict[int, bytes]) -> np.ndarray:
        sizes = np.zeros(max(spelled) + 1, dtype=np.int64)
        sizes[list(spelled)] = list(map(len, spelled.values()))
        return sizes

    def tokenize(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both id lists of a space and the text; none if a tokenizer doesn't give back these bytes."""
        ids_a, ids_b = self._encode_a(" " + text), self._encode_b(text)
        spelled_a, spelled_b = (map(s.__getitem__, ids) for s, ids in ((self._spelled_a, ids_a), (self._spelled_b, ids_b)))
        if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            return None
        return np.array(ids_a, dtype="<i4"), np.array(ids_b, dtype="<i4")

    def learn(self, texts: list[str]) -> None:
        """Tokenize the new words of many texts at a time."""
        if len(self._words) >= KNOWN_WORDS:
            self._words.clear()
        new = {word for text in texts for word in text.split(" ")}.difference(self._words)
        new = [word for word in new if word and not (word[0].isspace() or word[-1].isspace())]
        for first in range(0, len(new), WORDS_AT_A_TIME):
            words = new[first : first + WORDS_AT_A_TIME]
            if (ids := self.tokenize(" ".join(words))) is None:
                continue
            ends = np.cumsum([len(word.encode()) + 1 for word in words])
            cuts = []
            for part, sizes in zip(ids, (self.sizes_a, self.sizes_b)):
                at = 4 * (np.searchsorted(np.cumsum(sizes[part]), ends) + 1)
                spelled = part.tobytes()
                cuts.append([spelled[a:b] for a, b in zip([0, *at.tolist()], at.tolist())])
            self._words.update(zip(words, map(Spelling, *cuts)))

    def spell(self, text: str | None) -> Spelling:
        """Both id lists of the whole text; none for null and empty texts and those that a tokenizer changes."""
        if not text:
            return NO_TOKENS
        words = list(map(self._words.get, text.split(" ")))
        if None not in words:
            return Spelling(*map(b"".join, zip(*words)))
        ids = self.tokenize(text)
        return NO_TOKENS if ids is None else Spelling(ids[0].tobytes(), ids[1].tobytes())


@lru_cache(maxsize=1)
def both_tokenizers(folder: str) -> BothTokenizers:
    """One for all tasks of a worker process."""
    return BothTokenizers(folder)


@lru_cache(maxsize=1)
def _digits() -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of all ids below 100,000, from the left, with room for a separator, and their number."""
    ids = np.arange(MOST_IDS, dtype=np.int32)
    n = 1 + sum((ids >= 10**k).astype(np.int64) for k in range(1, 5))
    places = 10 ** np.maximum(n[:, None] - 1 - np.arange(6), 0)
    return (ids[:, None] // places % 10 + ord("0")).astype(np.uint8), n


def _write(ids_a: np.ndarray, ids_b: np.ndarray, cuts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Groups as text, one text up to each of ``ends``, which count cuts."""
    to_a, to_b = cuts.T
    sizes_a, sizes_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
    n = len(ids_a) + len(ids_b)
    ids, after = np.empty(n, dtype=np.int32), np.full(n, ord(","), dtype=np.uint8)
    ids[np.arange(len(ids_a)) + np.repeat(to_b - sizes_b, sizes_a)] = ids_a
    ids[np.arange(len(ids_b)) + np.repeat(to_a, sizes_b)] = ids_b
    after[to_a + to_b - sizes_b - 1] = ord("|")
    after[to_a + to_b - 1] = ord(";")
    digits, n_digits = _digits()
    rows, used = digits[ids], n_digits[ids]
    rows[np.arange(n), used] = after
    last = np.concatenate([[0], (to_a + to_b)])[ends]  # tokens up to each text's end
    used[last[np.diff(last, prepend=0) > 0] - 1] -= 1  # nothing behind a text's last token
    written = rows[np.arange(6) <= used[:, None]]
    offsets = np.concatenate([[0], np.cumsum(used + 1)])[np.concatenate([[0], last])]
    return pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(written)])


def align(tokenizers: BothTokenizers, texts: list[str | None]) -> pa.StructArray:
    """Alignments of a few texts, as :func:`aligned` describes them."""
    spelled = list(map(tokenizers.spell, texts))
    ids_a, ids_b = (np.frombuffer(b"".join(ids), dtype="<i4") for ids in zip(*spelled))
    n_a, n_b = (np.array([len(ids) // 4 for ids in column]) for column in zip(*spelled))
    cuts = shared_cuts(tokenizers.sizes_a[ids_a], tokenizers.sizes_b[ids_b])  # every text's end is one
    ends = np.searchsorted(cuts[:, 0], np.cumsum(n_a), side="right")
    links = ids_a[cuts[:, 0] - 1].astype(np.int64) * PAIR_BASE + ids_b[cuts[:, 1] - 1]
    columns = [pa.array(counts, pa.int64()) for counts in (n_a, n_b, np.diff(ends, prepend=0))]
    columns.append(_write(ids_a, ids_b, cuts, ends).cast(pa.string()))
    columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(links)))
    return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "groups", "links"])


def aligned(docs: DataFrame, text: str = "text", alignment: str = "alignment", tokenizer_dir: str | None = None) -> DataFrame:
    """Replace the text by how the byte-level and the piece tokenizer spell it, as a struct ``alignment``.

    ``n_a`` and ``n_b`` count the ids of either, and ``n_groups`` the groups. ``groups`` lists them in
    the text's order, as in ``5,6|7;8|9,10``: the byte-level ids, then the piece ids that spell the
    same bytes. ``links`` holds the two last ids of each group, which end together, as a * PAIR_BASE + b.
    Both tokenizers read a space before the text. Null and empty texts, and texts that a tokenizer
    doesn't give back byte by byte, have no ids. Other columns stay, but for one already named ``alignment``.

    ``tokenizer_dir`` holds both vocabularies on every executor (default: TOKENIZER_DIR there).
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*({alignment} - {text}))
    kept = [name for name in docs.columns if name != text]

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = both_tokenizers(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_TO_LEARN):
                some = batch.slice(first, TEXTS_TO_LEARN)
                texts = some.column(text).to_pylist()
                tokenizers.learn([value for value in texts if value])
                for at in range(0, len(texts), TEXTS_TO_ALIGN):  # what is written is larger than the texts
                    columns = some.slice(at, TEXTS_TO_ALIGN).select(kept).columns
                    yield pa.RecordBatch.from_arrays([*columns, align(tokenizers, texts[at : at + TEXTS_TO_ALIGN])], [*kept, alignment])

    types = [f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema if field.name != text]
    return docs.mapInArrow(in_batches, ", ".join([*types, f"`{alignment}` {SCHEMA}"]))


def link_counts(linked: DataFrame, links: str = "links") -> DataFrame:
    """How often each pair of ids is linked in the whole table, as ``link`` and ``n``.

    Of two tokens that end together, one's bytes end with the other's. Hence there are at most as many
    pairs as all tokens of both vocabularies have bytes (here some 500,000), however large the corpus.
    """
    return linked.select(F.explode(links).alias("link")).groupBy("link").agg(F.count("link").alias("n"))


def with_link_support(linked: DataFrame, counts: DataFrame, links: str = "links", support: str = "support") -> DataFrame:
    """Add what the corpus says about each row's links, as a struct.

    ``n_best`` counts the links that are their piece id's most frequent one in ``counts`` (ties
    included), and ``count_sum`` adds up the counts of all. ``counts`` comes from :func:`link_counts`,
    whose size the vocabularies bound; it is sent to every executor. Null links count as none.
    """
    ship_package(linked.sparkSession)
    table = counts.toArrow()
    known, n = table.column("link").to_numpy(), table.column("n").to_numpy()
    order = np.argsort(known)
    known, n = known[order], n[order]
    most = np.zeros(PAIR_BASE, dtype=np.int64)
    np.maximum.at(most, known % PAIR_BASE, n)
    sent = linked.sparkSession.sparkContext.broadcast((known, n, n == most[known % PAIR_BASE]))

    def supported(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, n, best = sent.value
        for column in columns:
            sizes = column.value_lengths().fill_null(0).to_numpy()
            ends = np.concatenate([[0], np.cumsum(sizes)])
            at = np.searchsorted(known, column.flatten().to_numpy())
            sums = [np.concatenate([[0], np.cumsum(values[at])])[ends] for values in (best, n)]
            yield pa.StructArray.from_arrays([pa.array(np.diff(s), pa.int64()) for s in sums], ["n_best", "count_sum"])

    return linked.withColumn(support, F.arrow_udf(supported, "struct<n_best: long, count_sum: long>")(links))
