"""URL filtering by listed sites and sections, entirely in DataFrame functions.

A listed URL, a host and the beginning of a path, covers the host and all its subdomains. Each page
thus has a few canonical URLs that a list might hold: every ending of its host with every beginning
of its path. A blocked Bloom filter of the list discards nearly all that aren't listed; an exact join
removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_URL = 16
MAX_BLOCKS = 1 << 16  # of 64 bits, so the filter never exceeds half a megabyte
_PROBES = 4


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: str) -> Column:
    """The few bits that a key sets in its block."""
    mask = F.lit(0).cast("long")
    for probe in range(_PROBES):
        bit = F.pmod(F.xxhash64(F.lit(probe), key), F.lit(64)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with ``words``: ``blocks`` 64-bit words, each holding the bits of the keys that fall in it."""
    set_bits = keys.select(_block("key", blocks).alias("block"), _mask("key").alias("mask"))
    words = set_bits.groupBy("block").agg(F.bit_or("mask").alias("mask"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    filled = every.join(words, "block", "left").select("block", F.coalesce("mask", F.lit(0).cast("long")).alias("mask"))
    return filled.agg(F.sort_array(F.collect_list(F.struct("block", "mask")))["mask"].alias("words"))


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``listed`` has ``host``, ``path``, ``verdict`` and ``priority``. Of all entries that cover a page,
    those of the highest priority count, and of these the longest; equal ones with different verdicts
    block. ``rule`` is that entry as text. Without one it is null, and the verdict is ``otherwise``.
    Null URLs and those without ``://`` have an empty host and path. Columns of the four names are
    replaced.
    """
    entries = listed.select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), "verdict", "priority")
    size = entries.agg(F.count("key").alias("n"), F.collect_set("n").alias("lengths")).first()
    blocks = min(MAX_BLOCKS, 1 << max(0, (size.n * BITS_PER_URL // 64)).bit_length())
    kept = [c for c in pages.columns if c not in {"host", "path", "rule", "verdict"}]
    located = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))

    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(size.lengths)])
    candidates = (
        located.select("host", "path")
        .withColumn("ending", F.explode(endings))
        .withColumn("beginning", F.explode(F.array_compact(beginnings)))
        .select("host", "path", F.concat("ending", "beginning").alias("key"))
    )
    bloom = F.broadcast(bloom_filter(entries, blocks))
    possible = candidates.join(
        bloom, F.get("words", _block("key", blocks)).bitwiseAND(_mask("key")) == _mask("key")
    ).drop("words")
    best = (
        possible.join(entries, "key")
        .groupBy("host", "path")
        .agg(F.max(F.struct("priority", F.length("key").alias("length"), "verdict", "key")).alias("_best"))
    )
    return located.join(best, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("_best.key").alias("rule"), F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict")
    )
