"""Rule-based document quality, entirely in DataFrame functions.

Besides counts of repeated lines and words, a document's mix of character classes and of common words
is compared with that of each reference language by Jensen-Shannon distance. The references are the
languages' own totals over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.session import materialize

#: The most common words of each reference language.
COMMON_WORDS = {
    "en": "the of and to in is that a".split(),
    "fr": "de la le et les des en un".split(),
    "de": "der die und in den von zu das".split(),
    "es": "de la que el en y los se".split(),
}
#: Character classes that are counted by pattern; letters a-z, in effect, make up the rest.
CHARACTER_CLASSES = ["[A-Z]", "[0-9]", r"[\x20\x09-\x0D]", "[.,]", "[!-+/:-@\\[-`{-~-]", r"[^\x00-\x7F]"]
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 50  # per cent of words
MIN_COMPARED_WORDS = 50  # shorter documents have no stable mix of words
MAX_CHARACTER_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.26

_LISTED = sorted({word for words in COMMON_WORDS.values() for word in words})


def _repeated_words(words: str, hashes: str) -> Column:
    """How many words lie in a run of three that occurs at least twice.

    Each run's number is sorted together with its place: 40 bits of its hash above 24 bits of place.
    Neighbours that agree are compared by their whole hashes. Repeated runs at places p and q, next to
    each other in the text, cover min(3, q - p) words from p on.
    """
    keyed = F.sort_array(
        F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~0xFFFFFF)).bitwiseOR(i.cast("long")))
    )
    place = lambda x: x.bitwiseAND(F.lit(0xFFFFFF)).cast("int")
    same = lambda x, y: F.coalesce(F.get(F.col(hashes), place(x)) == F.get(F.col(hashes), place(y)), F.lit(False))
    return keyed, place, same


def _counted(docs: DataFrame, text: str) -> DataFrame:
    """Add word, line and repetition counts, and the two histograms."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    with_words = docs.withColumn("_text", whole).withColumns(
        {"_words": F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), ""), "_lines": lines}
    )
    runs = F.transform(
        F.when(F.size("_words") > 2, F.sequence(F.lit(0), F.size("_words") - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    listed = F.array(*map(F.lit, _LISTED))
    hits = F.filter(F.transform("_words", lambda w: F.array_position(listed, w)), lambda at: at > 0)
    hashed = with_words.withColumns({"_runs": runs, "_hits": hits})
    keyed, place, same = _repeated_words("_words", "_runs")
    repeated = hashed.withColumn("_keyed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), keyed)).withColumn(
        "_places",
        F.sort_array(
            F.transform(
                F.filter("_keyed", lambda x, i: same(x, F.get("_keyed", i + 1)) | same(x, F.get("_keyed", i - 1))), place
            )
        ),
    )
    covered = F.aggregate(
        F.transform("_places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    classes = [F.regexp_count("_text", F.lit(c)).cast("double") for c in CHARACTER_CLASSES]
    characters = F.array(*classes, F.length("_text") - sum(classes[1:], classes[0]))
    common = F.transform(
        F.sequence(F.lit(1), F.lit(len(_LISTED))), lambda at: F.size(F.filter("_hits", lambda h: h == at)).cast("double")
    )
    return repeated.select(
        *[c for c in docs.columns if c != text],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        characters.alias("_characters"),
        F.concat(common, F.array((F.size("_words") - F.size("_hits")).cast("double"))).alias("_common"),
    )


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) between two histograms of equal length."""

    def total(x: Column) -> Column:
        return F.greatest(F.aggregate(x, F.lit(0.0), lambda s, v: s + v), F.lit(1e-9))

    def gain(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    shares = F.arrays_zip(F.transform(p, lambda v: v / total(p)).alias("a"), F.transform(q, lambda v: v / total(q)).alias("b"))
    sums = F.aggregate(shares, F.lit(0.0), lambda s, x: s + gain(x["a"], x["b"]) + gain(x["b"], x["a"]))
    return F.sqrt(F.greatest(sums / 2, F.lit(0.0)))


def quality_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Judge every whole text; ``lang`` tells which texts make up the references.

    Returns the other columns of ``docs`` with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few words, or mostly repeated ones),
    ``character_distance`` and ``word_distance`` to the nearest reference, and ``kept``. Distances are
    null, and don't count against a document, where it has too few words or its language has no reference.
    Null texts have no words. Texts may have up to 16 million words.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    made += ["character_distance", "word_distance", "kept"]
    plain = docs.select(text, "lang", *[c for c in docs.columns if c not in {text, "lang", *made}])
    counted = materialize(_counted(plain, text))
    sizes = {"_characters": len(CHARACTER_CLASSES) + 1, "_common": len(_LISTED) + 1}
    totals = (
        counted.where(F.col("lang").isin(*COMMON_WORDS))
        .groupBy("lang")
        .agg(*[F.array(*[F.sum(F.col(name)[i]) for i in range(n)]).alias(name) for name, n in sizes.items()])
    )
    # One row, with an entry for each reference language at most.
    references = totals.agg(F.collect_list(F.struct("lang", "_characters", "_common")).alias("_references"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    nearest = {
        made_of: F.when(
            (F.col("n_words") >= MIN_COMPARED_WORDS) & F.exists("_references", lambda r: r["lang"] == F.col("lang")),
            F.array_min(F.transform("_references", lambda r: js_distance(F.col(name), r[name]))),
        )
        for made_of, name in (("character_distance", "_characters"), ("word_distance", "_common"))
    }
    far = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    return (
        counted.crossJoin(F.broadcast(references))
        .withColumns({"base_failed": failed, **nearest})
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
        .drop("_characters", "_common", "_references")
    )
