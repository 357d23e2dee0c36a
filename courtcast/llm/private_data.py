"""Replaces personal data in documents by surrogates of the same kind and format.

A surrogate is derived from a secret key and the entity's plain value, so an entity gets the same one
in every document and in every way it is written. Surrogates of the whole corpus are checked against
each other and against all real values: where two entities would share one, or one would show a real
value, another is drawn, until all are distinct.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.names import GIVEN_NAMES, TITLES
from courtcast.llm.quality_rules import COMMON_WORDS
from courtcast.llm.shipping import ship_package
from courtcast.session import materialize

# Syllables of which surrogate family names are made.
SYLLABLES = {
    "latin": "bar den fel gor hal kin lor mer nov pel rin sal tor ven wil zan".split(),
    "cyrillic": "бор вел гор дан кор лев мир нов пет рад сав тим".split(),
    "greek": "βαρ γαλ δημ καλ λαμ μαν νικ παπ ραλ σταμ ταρ φιλ".split(),
}
GENDER_OF = {name.lower(): gender for (gender, _), names in GIVEN_NAMES.items() for name in names}

_CAPITALISED = r"[^\W\d_a-zß-öø-ÿа-яёα-ωά-ώ][^\W\d_]+"
_LOWER_TITLES = "|".join(title for title in TITLES if title.islower())
_WORD = re.compile(rf"(?<![^\W_])(?:{_CAPITALISED}|M(?=\.)|(?:{_LOWER_TITLES})(?=[ \xa0]))")
# What may stand between the words of a name: a hyphen, or a space with initials and particles behind it.
_PARTS = r"(?:(?:[^\W\d_]\.|de|la|las|los|del|della|di|da|do|dos|du|des|le|van|von|vom|der|den|ter|zu|y|e|bin|al)[ \xa0])*(?:[^\W\d_]['’])?"
_BETWEEN = re.compile(rf"-|[ \xa0]{_PARTS}")
_AFTER_TITLE = re.compile(rf"(?:\.[ \xa0]?|[ \xa0]){_PARTS}")
_IS_TITLE = frozenset(TITLES)
_NO_NAMES = frozenset(word for words in COMMON_WORDS.values() for word in words)
_DOMAIN = re.compile(r"@[\w-]+(?:\.[\w-]+)+")
_LOCAL = re.compile(r"[\w.+-]")
_NUMBER = re.compile(r"[+(\d][\d ().-]{5,}\d")
_ADDRESS = re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])")
_CARD = re.compile(r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)")
_PHONE = re.compile(r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<!\d)\+\d{9,14}(?!\d)")
# Numbers written with pairs of digits: from abroad, with a leading zero, or of nine digits from 6 to 9 on.
_PAIRED_PHONE = re.compile(
    r"(?<![\d.])(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?\d{1,4}|\(?0\d{1,4}\)?|[6-9]\d{1,2})([ .-])\d{2,3}(?:\1\d{2,3}){2,3}(?![ .-]?\d)"
)


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str  # the same however the entity is written


def find_people(text: str) -> list[Mention]:
    """Every mention of the people whom the text names in full or by title, by whichever of their names.

    A name in full is a listed given name, or several, with a family name behind it.
    """
    words, known, at = list(_WORD.finditer(text)), {}, 0

    def joined(i: int, pattern: re.Pattern) -> bool:
        return i + 1 < len(words) and bool(pattern.fullmatch(text, words[i].end(), words[i + 1].start()))

    while at < len(words):
        first = at
        while words[at][0] in _IS_TITLE and joined(at, _AFTER_TITLE):
            at += 1
        titled = at > first
        given = []
        while words[at][0].lower() in GENDER_OF and joined(at, _BETWEEN):
            given.append(words[at][0].lower())
            at += 1
        family = words[at][0].lower()
        if (titled or given) and words[at][0] not in _IS_TITLE and family not in _NO_NAMES:
            known |= {name: GENDER_OF[name] for name in given}
            known.setdefault(family, "family")
            while joined(at, _BETWEEN) and text[words[at].end()] == "-":
                at += 1
                known.setdefault(words[at][0].lower(), "family")
        at += 1
    return [Mention(*m.span(), known[m[0].lower()], m[0].lower()) for m in words if m[0].lower() in known]


def find_private(text: str) -> list[Mention]:
    """E-mail and IP addresses, card and phone numbers, and names of people; none overlap."""
    found = []
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start and _LOCAL.match(text, start - 1):
                start -= 1
            if start < m.start():
                found.append(Mention(start, m.end(), "email", text[start : m.end()].lower()))
    for run in _NUMBER.finditer(text):
        for kind, pattern in (("address", _ADDRESS), ("card", _CARD), ("phone", _PHONE), ("phone", _PAIRED_PHONE)):
            for m in pattern.finditer(text, *run.span()):
                if pattern is _PAIRED_PHONE and sum(map(str.isdigit, m[0])) < 9:
                    continue
                if kind != "address":
                    found.append(Mention(*m.span(), kind, re.sub(r"\D", "", m[0])))
                elif all(int(part) < 256 for part in m[0].split(".")):
                    found.append(Mention(*m.span(), kind, m[0]))
    found += find_people(text)
    kept: list[Mention] = []
    for mention in sorted(found, key=lambda x: (x.start, -x.end)):
        if not kept or mention.start >= kept[-1].end:
            kept.append(mention)
    return kept


def _script(value: str) -> str:
    return "cyrillic" if re.search("[а-яё]", value) else "greek" if re.search("[α-ωά-ώ]", value) else "latin"


def _luhn(digits: str) -> int:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """A plain value of the same kind, length and script; each attempt gives another.

    Later attempts draw from a wider range, since a short format may have no free value left.
    """
    seed = hashlib.blake2b(f"{kind}\0{value}\0{attempt}".encode(), key=key).digest()
    number = int.from_bytes(seed, "big")

    def draw(n: int) -> int:
        nonlocal number
        number, drawn = divmod(number, n)
        return drawn

    if kind == "email":
        local, _, domain = value.partition("@")
        swap = {True: "0123456789", False: "abcdefghijklmnopqrstuvwxyz"}
        local = "".join(swap[c.isdigit()][draw(10 if c.isdigit() else 26)] if c.isalnum() else c for c in local[-24:])
        extra = "".join(swap[False][draw(26)] for _ in range(4 + attempt))
        return f"{local}@{extra}.example.{'net' if domain.endswith('net') else 'org' if domain.endswith('org') else 'com'}"
    if kind == "address":
        least = [(0, 10, 100)[len(part) - 1] if attempt < 8 else 0 for part in value.split(".")]
        most = [(10, 100, 256)[len(part) - 1] if attempt < 8 else 256 for part in value.split(".")]
        return ".".join(str(a + draw(b - a)) for a, b in zip(least, most))
    if kind in ("card", "phone"):
        keep = 1 if kind == "card" or len(value) > 8 else 0  # the network, the country or the leading zero
        digits = value[:keep] + "".join(str(draw(10)) for _ in value[keep:])
        if kind == "card" and not _luhn(value):
            digits = digits[:-1] + "0"
            digits = digits[:-1] + str(-_luhn(digits) % 10)
        return digits
    script = _script(value)
    if kind == "family":
        return "".join(SYLLABLES[script][draw(len(SYLLABLES[script]))] for _ in range(2 + attempt))
    names = GIVEN_NAMES[kind, script]
    return "-".join(names[draw(len(names))].lower() for _ in range(1 + attempt))


def in_format_of(written: str, kind: str, value: str) -> str:
    """Write a plain value as ``written`` is: its separators for numbers, its capitals for words."""
    if kind in ("card", "phone"):
        digits = iter(value)
        return "".join(next(digits) if c.isdigit() else c for c in written)
    if written.isupper():
        return value.upper()
    return value.title() if kind in ("family", "female", "male") else value


def replaced(text: str, values: dict[tuple[str, str], str]) -> str:
    parts, at = [], 0
    for m in find_private(text):
        parts += [text[at : m.start], in_format_of(text[m.start : m.end], m.kind, values[m.kind, m.value])]
        at = m.end
    return "".join([*parts, text[at:]])


def distinct_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """A surrogate for each distinct (kind, value), none equal to another or to a real value of its kind."""

    def propose(attempt: int):
        def proposed(kinds: pa.Array, values: pa.Array) -> pa.Array:
            pairs = zip(kinds.to_pylist(), values.to_pylist())
            return pa.array([surrogate(key, kind, value, attempt) for kind, value in pairs], pa.string())

        return F.arrow_udf(proposed, "string")("kind", "value")

    real = entities.select("kind", F.col("value").alias("surrogate"))
    taken, waiting, attempt = None, entities, 0
    while taken is None or not waiting.isEmpty():
        free = waiting.withColumn("surrogate", propose(attempt)).join(real, ["kind", "surrogate"], "left_anti")
        if taken is not None:
            free = free.join(taken, ["kind", "surrogate"], "left_anti")
        won = free.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        taken = materialize(won if taken is None else taken.unionByName(won))
        waiting = entities.join(taken, ["kind", "value"], "left_anti")
        attempt += 1
    return taken


def replace_private(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and add ``n_private``, the number of places replaced.

    Null texts stay null, with 0 places. All rows and other columns stay as they are; a column already
    named ``n_private`` is replaced. Only texts with personal data are shuffled, joined to their
    surrogates by a digest of the text, so copies share them.
    """
    ship_package(docs.sparkSession)
    secret = hashlib.blake2b(key.encode()).digest()

    def found(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": m.kind, "value": m.value} for m in find_private(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()})))

    def rewritten(texts: pa.Array, pairs: pa.Array) -> pa.Array:
        tables = ({(p["kind"], p["value"]): p["surrogate"] for p in row.as_py()} for row in pairs)
        return pa.array([replaced(t.as_py(), values) for t, values in zip(texts, tables)], pa.string())

    # Non-deterministic for the optimiser only, which would otherwise search a text once for each use.
    find = F.arrow_udf(found, "array<struct<kind string, value string>>").asNondeterministic()
    searched = docs.withColumn("_found", find(text)).withColumn("n_private", F.size("_found"))
    private = searched.where("n_private > 0").withColumn("_digest", F.md5(text))
    pairs = materialize(private.select("_digest", F.inline("_found")).distinct())
    surrogates = distinct_surrogates(pairs.select("kind", "value").distinct(), secret)
    by_text = (
        pairs.join(surrogates, ["kind", "value"])
        .groupBy("_digest")
        .agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("_pairs"))
    )
    columns = [c for c in docs.columns if c != "n_private"] + ["n_private"]
    changed = private.join(by_text, "_digest").withColumn(text, F.arrow_udf(rewritten, "string")(text, "_pairs"))
    return searched.where("n_private = 0").select(columns).unionByName(changed.select(columns))
