"""Alignment of two vocabularies against a plain walk over both libraries' own tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np

from courtcast.llm import queries, token_alignment
from courtcast.llm.token_alignment import PAIR_BASE

# Made up: white space of all kinds, both tokenizers' special strings, and text that one of them changes.
TEXTS = [
    None, "", " ", "\n", "  two  spaces \n and\n\n lines ", "it's 12 'tis ok", "a \xa0b　 c\x00d \x1c z", " lead",
    "é 😀 漢字 <|endoftext|> </s> <s> <0x41>", "a ▁ stands for a space", "the same words the same words", "the same words the same words",
    "z" * 5000, "Donaudampfschifffahrt over and over " * 500,
]


def _plain(text: str | None) -> tuple[int, int, list[tuple[list[int], list[int]]]]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_FILE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))
    if not text:
        return 0, 0, []
    known = token_alignment.both_tokenizers(folder)
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    spelled_a, spelled_b = [known._spelled_a[i] for i in ids_a], [known._spelled_b[i] for i in ids_b]
    if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
        return 0, 0, []
    ends_a, ends_b = np.cumsum(list(map(len, spelled_a))), np.cumsum(list(map(len, spelled_b)))
    groups = [([], []) for _ in {*ends_a.tolist()} & {*ends_b.tolist()}]
    cuts = np.intersect1d(ends_a, ends_b)
    for side, (ids, ends) in enumerate(((ids_a, ends_a), (ids_b, ends_b))):
        for token, end in zip(ids, ends):
            groups[int(np.searchsorted(cuts, end))][side].append(token)
    return len(ids_a), len(ids_b), groups


def test_alignment_equals_a_plain_walk(spark, tmp_path):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, alignment string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.aligned_tokens(spark, str(tmp_path)).collect()
    plain = [_plain(text) for text in [*TEXTS, TEXTS[-1]]]
    links = [[(a[-1], b[-1]) for a, b in groups] for _, _, groups in plain]
    counts = Counter(pair for some in links for pair in some)
    most: Counter = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(found) == len(TEXTS) + 1
    for row in found:
        n_a, n_b, groups = plain[row.doc_id]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        own = links[row.doc_id]
        best, total = sum(counts[pair] == most[pair[1]] for pair in own), sum(counts[pair] for pair in own)
        assert tuple(row) == (row.doc_id, n_a, n_b, len(groups), len(own), best, total, digest)


def test_links_are_the_last_ids_of_each_group(spark):
    docs = spark.createDataFrame([("unbelievable things",)], "text string")
    found = token_alignment.aligned(docs).first().alignment
    groups = [[side.split(",") for side in group.split("|")] for group in found.groups.split(";")]
    assert found.links == [int(a[-1]) * PAIR_BASE + int(b[-1]) for a, b in groups]


def test_alignment_of_an_empty_table(spark):
    empty = token_alignment.aligned(spark.createDataFrame([], "text string")).select("alignment.links")
    assert token_alignment.with_link_support(empty, token_alignment.link_counts(empty)).count() == 0
