"""Jobs of the form ``job(spark, data_dir) -> DataFrame``: each operator over its whole table."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm import html_extraction, merkle, near_duplicates, packing, piece_tokenizer, private_data
from courtcast.llm import quality_classifier
from courtcast.llm import quality_rules as rules
from courtcast.llm import secret_scan, token_alignment, top_k_search, toxicity, url_filter
from courtcast.llm.labelled import held_out
from courtcast.session import fresh_path

SURROGATE_KEY = "documents"  # a real corpus needs a secret of its own
TOXIC_FROM = 0.5
GOOD_FROM = 0.3
#: Sections of sites to keep or leave out: host, beginning of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def private_data_surrogates(spark: SparkSession, data_dir: str, key: str = SURROGATE_KEY) -> DataFrame:
    """Every document with its personal data replaced by surrogates, which depend on the secret ``key``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return private_data.replace_private(docs, key)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-matching vectors for every fiftieth vector."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_k_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives back the text."""
    encoded = piece_tokenizer.with_piece_ids(table(spark, data_dir, "documents").select("doc_id", "text"))
    decoded = piece_tokenizer.with_decoded_text(encoded)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), F.expr("decoded <=> text").alias("restored"))


def _predictions(scored: DataFrame, threshold: float, *more: str) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted, *more)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, with the labelled examples that speak for it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity_model(docs, table(spark, data_dir, "labels"))
    return _predictions(toxicity.score_toxicity(docs, model), TOXIC_FROM, "evidence")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, by the pieces in which they lie in training sequences."""
    pieces = packing.pack(table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts of repetition, and whether the quality rules keep it."""
    return rules.quality_rules(table(spark, data_dir, "documents").select("doc_id", "text", "lang"))


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, a digest of the spans that fixed patterns find, and all spans."""
    docs = secret_scan.with_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    found = F.col("secrets")
    kinds = F.transform(found, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    fixed = F.filter(found, lambda s: s["kind"] != "novel")
    digest = F.sha2(_span_text(fixed), 256).alias("base_sha256")
    return docs.select("doc_id", *counts, digest, _span_text(found).alias("spans"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, as learnt from labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.fit_quality_model(docs, table(spark, data_dir, "labels"))
    return _predictions(quality_classifier.score_quality(docs, model), GOOD_FROM)


def blocked_sites(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Unwanted sites as ``host``, from a text file or folder of them, by default the package's own list.

    One host a line, which covers its subdomains; blank lines and those from ``#`` on don't count.
    """
    if path is None:
        own = resources.files("courtcast.llm").joinpath("blocked_sites.txt").read_text("utf-8")
        lines = spark.createDataFrame([(line,) for line in own.splitlines()], "value string")
    else:
        lines = spark.read.text(path)
    hosts = lines.select(F.lower(F.trim("value")).alias("host"))
    return hosts.where("host != '' and not startswith(host, '#')").distinct()


def page_verdicts(spark: SparkSession, data_dir: str, blocked_path: str | None = None) -> DataFrame:
    """Whether to keep or block every page, by the rules for sites and sections.

    Where no rule fits, pages of :func:`blocked_sites` are blocked.
    """
    columns = "host string, path string, verdict string, priority int"
    rules_first = spark.createDataFrame([(*rule, 1) for rule in URL_RULES], columns)
    sites = blocked_sites(spark, blocked_path).selectExpr("host", "'' as path", "'block' as verdict", "0 as priority")
    judged = url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules_first.unionByName(sites))
    names = [host + path for host, path, _ in URL_RULES]
    return judged.select("page_id", "host", "path", F.when(F.col("rule").isin(names), F.col("rule")).alias("rule"), "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its number of characters."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = html_extraction.with_main_text(pages, html_extraction.train_block_trees(spark))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids in two vocabularies, matched where their tokens end together.

    Besides counts and a digest of the groups, it says how well the corpus supports the links.
    """
    docs = token_alignment.aligned(table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    path = fresh_path(spark, "aligned-tokens")  # tokenized once, read for the counts and again for the documents
    found = docs.select("doc_id", "alignment.*").select("doc_id", "n_a", "n_b", "n_groups", "links", digest)
    found.write.option("compression", "zstd").parquet(path)
    found = spark.read.parquet(path)
    supported = token_alignment.with_link_support(found, token_alignment.link_counts(found))
    n_links = F.size("links").cast("long").alias("n_links")
    return supported.select("doc_id", "n_a", "n_b", "n_groups", n_links, "support.*", "groups_sha256")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof that it belongs to the dataset, tried on altered copies of one in five.

    An altered copy has its capital letters A-Z in lower case; its proof must not lead to the root.
    """
    docs = table(spark, data_dir, "documents")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf, altered = (
        merkle.row_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text) for text in (F.col("text"), lower)
    )
    shown = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, altered).otherwise(leaf)
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), shown.alias("shown"))
    proven = merkle.with_proofs(rows, "source", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    folded = merkle.folded(F.col("shown"), F.col("proof")).alias("folded_root")
    proven = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded)
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
