"""Finds secrets in texts: known patterns, and strings that compression can't explain.

Besides fixed patterns, long strings near a sensitive word are measured by novelty: the bytes that
they add to the zstandard-compressed text around them. The compressor is primed with a dictionary of
common identifiers, and reads some prose in four languages first, so that it knows how often letters
occur. Ordinary words, paths and repeated names then add little, however long; random keys add at
least all of their information.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.shipping import ship_package

KINDS = ["assign", "access", "hex", "novel"]
CONTEXT = 256  # characters on either side, which novelty is measured against and may hold a sensitive word
MIN_LENGTH = 16
MIN_NOVELTY = 0.8  # added bytes per character

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SENSITIVE_WORDS = (
    "auth authentication authorization bearer credential key passphrase passwd password private pwd secret signature token"
).split()
# Words stand apart or begin a part of an identifier, as in api_key and apiKey, but not in turkey or author.
_CAPITALIZED = "|".join(word.capitalize() for word in _SENSITIVE_WORDS)
_SENSITIVE = re.compile(
    rf"(?:(?<![A-Za-z])(?:{'|'.join(_SENSITIVE_WORDS)}|{_CAPITALIZED}|{'|'.join(_SENSITIVE_WORDS).upper()})|(?<=[a-z])(?:{_CAPITALIZED}))[sS]?(?![a-z])"
)
_STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_LENGTH},}}")

# Words of ordinary code and configuration, which a secret has nothing in common with.
IDENTIFIERS = (
    "abstract access account address api_key application argument array async authorization await base64 bearer "
    "boolean buffer certificate character class client_id client_secret config connection const container content "
    "context cookie credential database default define delete description directory document element encoding "
    "endpoint environment example exception export false function getattribute header hostname https://www. "
    "identifier implements import include index instance integer interface iterator javascript language length "
    "localhost message method module namespace null number object option package parameter password path port "
    "private_key procedure process project property protected protocol public_key query request response return "
    "schema secret select self server service session signature source static string struct template timestamp "
    "token transaction true undefined update username value variable version void while account administration "
    "application automation billing business communication configuration controller customer deployment development "
    "environment information infrastructure integration internationalization management monitoring "
    "notification organization payment platform production provider registration repository resource responsibility "
    "customer-service staging storage subscription testing verification worker"
)

# Prose whose letters and word parts are common in long words of English, German, French and Spanish.
PROSE = (
    "the development of international organizations and governments requires responsible administration, because counter "
    "revolution, incomprehensible characteristics and interdisciplinary understanding are possible consequences of "
    "constitutional changes. Die Gesellschaft für Versicherungen, Geschwindigkeit und Schifffahrt hat ihre Verantwortung in "
    "der Wirtschaft, und das Bundesgericht begrenzt die Rechte der Krankenversicherung durch Beiträge. Le développement "
    "constitutionnel du gouvernement français, avec l'établissement des responsabilités et des événements particulièrement "
    "importants. La responsabilidad de las instituciones, el funcionamiento de la administración y el conocimiento de los "
    "trabajadores especialmente en la organización. "
)


class Span(NamedTuple):
    start: int
    end: int
    kind: str


@lru_cache(maxsize=1)
def _compressor():
    import zstandard

    primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode() * 2, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=6, dict_data=primed, write_content_size=False, write_checksum=False)


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that a string adds to the text around it, per character."""
    around = PROSE + text[max(0, start - CONTEXT) : start] + text[end : end + CONTEXT]
    compress = _compressor().compress
    added = len(compress((around + text[start:end]).encode(errors="replace"))) - len(compress(around.encode(errors="replace")))
    return added / (end - start)


def find_secrets(text: str) -> list[Span]:
    """Spans in code points, by start and then kind; spans of different patterns may overlap.

    ``assign`` is a value of 12 or more characters given to a sensitive name, ``access`` a cloud access
    key id of 18 or more, ``hex`` a run of 16 or more hexadecimal digits, and ``novel`` an
    incompressible string that no other pattern covers, with a sensitive word at most CONTEXT characters
    before or behind it. Every such string is measured.
    """
    found = []
    if ":" in text or "=" in text:
        found += [Span(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [Span(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [Span(*m.span(), "hex") for m in _HEX.finditer(text)]
    fixed = list(found)
    for string in _STRING.finditer(text):
        start, end = string.span()
        if any(s.start < end and start < s.end for s in fixed):
            continue
        near = (max(0, start - CONTEXT), start), (end, end + CONTEXT)
        if any(_SENSITIVE.search(text, *part) for part in near) and novelty(text, start, end) >= MIN_NOVELTY:
            found.append(Span(start, end, "novel"))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def with_secrets(docs: DataFrame, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """Add an array of the secrets' ``kind``, ``start`` and ``end`` in the whole text, as :func:`find_secrets` orders them.

    Null and empty texts have none. A column already named ``secrets`` is replaced.
    """
    ship_package(docs.sparkSession)

    def scanned(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        for column in columns:
            rows = [[s._asdict() for s in find_secrets(t.as_py())] if t.is_valid else [] for t in column]
            yield pa.array(rows, pa.list_(span))

    scan = F.arrow_udf(scanned, "array<struct<kind string, start long, end long>>").asNondeterministic()
    return docs.withColumn(secrets, scan(text))
