"""Packing of tokenized documents into training sequences of one length, with little padding.

Overlong documents are first cut into full windows. What remains is placed longest first, each piece
into the tightest open window that still has room, found by a segment tree over remaining room. Every
task packs the documents it reads, so no text is shuffled. A window left rather empty at the end is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from courtcast.llm.shipping import ship_package

SEQUENCE_TOKENS = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
MIN_FILL = 31 / 32
TASK_TOKENS = 4_000_000  # packed at a time in one task
KNOWN_WORDS = 400_000
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers.

    The tokenizer drops white space and never joins what it separates, so a text's ids are those of
    its words. It also lower-cases, and splits letters from punctuation, so a word of letters with
    punctuation behind it is looked up in two parts. Both tables start anew when full.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            if len(self._parts) >= KNOWN_WORDS:
                self._parts.clear()
            ids = np.array(self._tokenizer.encode(part, add_special_tokens=False).ids, dtype="<u4").tobytes()
            self._parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(".,!?%$&*#")
        if letters.isalpha() and "Σ" not in letters:  # a sigma's lower case depends on what follows
            ids = self._part(letters.lower())
            ids += self._part(word[len(letters) :]) if len(letters) < len(word) else b""
        else:
            ids = self._part(word)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def forget(self) -> None:
        """Empty both tables, which take some hundred MB when full."""
        self.clear()
        self._parts.clear()


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One tokenizer for all tasks of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_file(path))


class OpenWindows:
    """Windows by remaining room; finds the one with the least room that suffices."""

    def __init__(self, most_room: int) -> None:
        self._leaves = 1 << most_room.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(self._leaves)]

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        if room:
            self._windows[room].append(window)
            self._change(room, 1)

    def take_tightest(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the window, with its room, or None if no window has the room."""
        node = self._leaves + needed
        while not self._count[node]:
            while node & 1:  # no nodes to the right under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows as lists of positions in ``lengths``, none of which exceeds ``capacity``."""
    windows: list[list[int]] = []
    tree = OpenWindows(capacity)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, room = tree.take_tightest(lengths[piece]) or (len(windows), capacity)
        if window == len(windows):
            windows.append([])
        windows[window].append(piece)
        tree.add(window, room - lengths[piece])
    return windows


def sequence_sizes(used: int, capacity: int, min_fill: float = MIN_FILL) -> list[int]:
    """One sequence for a well-filled window; else the powers of two that make up its tokens."""
    if used >= min_fill * capacity:
        return [used]
    return [1 << bit for bit in reversed(range(used.bit_length())) if used >> bit & 1]


def pack_documents(documents: list[tuple[int | None, bytes]], capacity: int) -> Iterator[list[tuple]]:
    """Sequences of (doc_id, start, length, ids, doc_tokens, offset), from documents' ids."""
    rest: list[tuple[int, int]] = []
    for number, (doc_id, ids) in enumerate(documents):
        n = len(ids) // 4
        for start in range(0, n - capacity + 1, capacity):
            yield [(doc_id, start, capacity, ids[4 * start : 4 * (start + capacity)], n, 0)]
        if n % capacity:
            rest.append((number, n - n % capacity))
    lengths = [len(documents[number][1]) // 4 - start for number, start in rest]
    for window in best_fit_decreasing(lengths, capacity):
        sizes = sequence_sizes(sum(lengths[i] for i in window), capacity)
        sequence, offset = [], 0
        for i in window:
            number, start = rest[i]
            doc_id, ids = documents[number]
            n = len(ids) // 4
            while start < n:
                length = min(n - start, sizes[0] - offset)
                sequence.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], n, offset))
                start, offset = start + length, offset + length
                if offset == sizes[0]:
                    yield sequence
                    sizes, sequence, offset = sizes[1:], [], 0


def pack(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and pack them into sequences.

    Returns one row per piece of a document: ``doc_id``, ``start`` (the document's tokens before the
    piece), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence. Null and empty texts consist of the end token. Other columns are left out.
    ``tokenizer_dir`` holds ``word_bpe_49k.json`` on every executor (default: TOKENIZER_DIR there).
    """
    ship_package(docs.sparkSession)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        end = np.array([end_id], dtype="<u4").tobytes()
        types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        sequence_id = TaskContext.get().partitionId() << 40
        waiting: list[tuple[int | None, bytes]] = []

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            done: list[tuple] = []
            for sequence in pack_documents(waiting, capacity):
                done += [(*piece[:5], sequence_id, piece[5]) for piece in sequence]
                sequence_id += 1
                if len(done) >= 2000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
                    done = []
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        n = 0
        try:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids = known.of(text.as_py() or "") + end
                    waiting.append((doc_id, ids))
                    n += len(ids) // 4
                    if n >= TASK_TOKENS:
                        yield from rows()
                        waiting, n = [], 0
        finally:
            known.forget()  # the process goes on to serve other steps, which need the memory
        yield from rows()

    return docs.select("doc_id", "text").mapInArrow(packed, SCHEMA)
