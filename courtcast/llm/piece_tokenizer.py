"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer spells a text out in pieces. An arc consumes the characters of one piece, or one
character without a piece as its UTF-8 bytes; its weight comes from the model. For a unigram model the
weight is the piece's negative log probability, so the path of least total weight is the best
segmentation. A merge-based (BPE) model has no such sum: there, two pieces may follow each other only
if merging their characters in the model's order gives back just these two, and any other succession
weighs infinity. Exactly one path is then finite, and it is the one that merging produces.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.shipping import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
KNOWN = 100_000  # entries of a table; a worker process holds a few such tables
BYTE_WEIGHT = 1000.0  # a byte arc is taken only where no piece fits
_UNITS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class Known(dict):
    """Results by text, each computed when first asked for.

    A full table is set aside and a new one begun. What is asked for again moves over to it, and the
    rest goes when that one is full: frequent words stay, and words seen once don't pile up.
    """

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self._compute = compute
        self._older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        result = self._older.get(text)
        if result is None:
            result = self._compute(text)
        if len(self) >= KNOWN:
            self._older = dict(self)
            self.clear()
        self[text] = result
        return result


class PieceTransducer:
    """The compiled model: pieces, byte fallback and, for BPE, which pieces may follow each other."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: dict[int, int], merges: bool) -> None:
        """``pieces`` by id; control and byte pieces are empty strings."""
        self.ids = {piece: i for i, piece in enumerate(pieces) if piece}
        self.score_of = {piece: scores[i] for piece, i in self.ids.items()}
        self.byte_ids, self.merges = byte_ids, merges
        # The states: every beginning of a piece, and whether it is one.
        self.is_piece = {piece[:i]: False for piece in self.ids for i in range(1, len(piece))} | dict.fromkeys(self.ids, True)
        self.inner = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self._follows: dict[tuple[str, str], bool] = {}
        self._parts = Known(self._part)
        self._words = Known(self._word)

    @classmethod
    def from_file(cls, path: str) -> PieceTransducer:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as f:
            spec = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        normalizer = spec.normalizer_spec
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or not normalizer.add_dummy_prefix:
            raise ValueError("only models that keep characters and spaces, and put a space in front, are supported")
        model = SentencePieceProcessor(model_file=path)
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(len(model))]
        pieces = [model.id_to_piece(i) if keep else "" for i, keep in enumerate(plain)]
        byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(len(model)) if model.is_byte(i)}
        merges = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        return cls(pieces, [model.get_score(i) for i in range(len(model))], byte_ids, merges)

    def merges_into(self, before: str, piece: str) -> bool:
        """Whether merging the characters of both gives back the two.

        Of all neighbours, the pair whose piece scores best is joined, the left one of equals, until no
        pair makes a piece. One look at a merge across the border is enough to tell that it doesn't.
        """
        if before and before + piece in self.ids:
            return False
        parts, border = [*before, *piece], len(before)
        score = self.score_of.get
        joins = [score(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
        while joins and (best := max(joins)) > -math.inf:
            at = joins.index(best)
            if at + 1 == border:
                return False
            border -= at < border
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joins[at]
            if at:
                joins[at - 1] = score(parts[at - 1] + parts[at], -math.inf)
            if at < len(joins):
                joins[at] = score(parts[at] + parts[at + 1], -math.inf)
        return len(parts) == 1 + bool(before)

    def _may_follow(self, before: str, piece: str) -> bool:
        """Whether the arc for ``piece`` behind ``before`` has a finite weight in a merge-based model."""
        if len(self._follows) >= 2 * KNOWN:
            self._follows.clear()
        valid = self._follows[before, piece] = self.merges_into(before, piece)
        return valid

    def shortest_path(self, text: str) -> list[str]:
        """The pieces along the path of least weight from the text's start to its end."""
        last = self._finite_path(text) if self.merges else self._lightest_path(text)
        path, end = [], len(text)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _finite_path(self, text: str) -> list[str]:
        """Where all finite weights are zero, the first path found is the shortest: longest arcs go first.

        Only one finite path leads to any place, so a place reached once needs no second look.
        """
        size, start, waiting = len(text), 0, []
        last = [""] * (size + 1)
        is_piece, inner, follows = self.is_piece, self.inner, self._follows
        while start < size:
            waiting.append((start, text[start]))
            for end in range(start + 2, size + 1):
                piece = text[start:end]
                whole = is_piece.get(piece)
                if whole:
                    waiting.append((start, piece))
                elif whole is None:
                    break
            while waiting:
                at, piece = waiting.pop()
                start = at + len(piece)
                if last[start]:
                    continue
                before = last[at]
                pair = (before, piece) if before and before[-1] + piece[0] in inner else ("", piece)
                valid = follows.get(pair)
                if self._may_follow(*pair) if valid is None else valid:
                    last[start] = piece
                    break
        return last

    def _lightest_path(self, text: str) -> list[str]:
        """The last piece of the lightest path to every place."""
        weights, last = [0.0] + [math.inf] * len(text), [""] * (len(text) + 1)
        for start in range(len(text)):
            for end in range(start + 1, len(text) + 1):
                piece = text[start:end]
                if end > start + 1 and piece not in self.is_piece:
                    break
                if end == start + 1 or self.is_piece[piece]:
                    weight = weights[start] - self.score_of.get(piece, -BYTE_WEIGHT)
                    if weight < weights[end]:
                        weights[end], last[end] = weight, piece
        return last

    def _part(self, text: str) -> bytes:
        found: list[int] = []
        for piece in self.shortest_path(text):
            known = self.ids.get(piece)
            found += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return array("i", found).tobytes()

    def _unit(self, unit: str) -> bytes:
        """A word with the spaces before it. It is cut where no piece holds the two characters around the cut."""
        cuts = [i for i in range(1, len(unit)) if unit[i - 1 : i + 1] not in self.inner]
        return b"".join([self._parts[unit[a:b]] for a, b in zip([0, *cuts], [*cuts, len(unit)])])

    def _word(self, word: str) -> bytes:
        """What lies between two spaces, with the first of them."""
        return b"".join(map(self._unit, _UNITS.findall(SPACE + word)))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; none for an empty one."""
        if not text:
            return np.empty(0, dtype="<i4")
        if text[0] == " " or "  " in text or SPACE in text:  # several spaces may be one piece
            found = map(self._unit, _UNITS.findall(SPACE + text.replace(" ", SPACE)))
        else:
            found = map(self._words.__getitem__, text.split(" "))
        return np.frombuffer(b"".join(found), dtype="<i4")


def decode(ids: np.ndarray, spelled: list[bytes]) -> str:
    """The text that pieces spell; ``spelled`` holds every piece's bytes."""
    text = b"".join(map(spelled.__getitem__, ids.tolist())).decode(errors="replace")
    return text.replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=2)
def spellings(path: str) -> list[bytes]:
    """Every piece's bytes, which is all that decoding needs; none for control pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).encode() for i in range(len(model))]
    return [bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece for i, piece in enumerate(plain)]


@lru_cache(maxsize=2)
def transducer(path: str) -> PieceTransducer:
    """One for all tasks of a worker process."""
    return PieceTransducer.from_file(path)


def _path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def with_piece_ids(docs: DataFrame, text: str = "text", ids: str = "ids", tokenizer_dir: str | None = None) -> DataFrame:
    """Add the whole text's piece ids as an array; null for a null text, empty for an empty one.

    ``tokenizer_dir`` holds the model on every executor (default: TOKENIZER_DIR there). A column
    already named ``ids`` is replaced.
    """
    ship_package(docs.sparkSession)

    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = transducer(_path(tokenizer_dir))
        for column in columns:
            yield pa.array([model.encode(t.as_py()) if t.is_valid else None for t in column], pa.list_(pa.int32()))

    return docs.withColumn(ids, F.arrow_udf(encoded, "array<int>").asNondeterministic()(text))


def with_decoded_text(docs: DataFrame, ids: str = "ids", text: str = "decoded", tokenizer_dir: str | None = None) -> DataFrame:
    """Add the text that piece ids spell; null for null ids. The inverse of :func:`with_piece_ids`
    for texts that don't hold the character that stands for a space."""
    ship_package(docs.sparkSession)

    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = spellings(_path(tokenizer_dir))
        for column in columns:
            yield pa.array([decode(x.values.to_numpy(), spelled) if x.is_valid else None for x in column], pa.string())

    return docs.withColumn(text, F.arrow_udf(decoded, "string")(ids))
