"""The corpus operators over folders of tables: each function takes a session and such a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.config import new_work_dir, table_path
from changefold.llm import (
    decontaminate,
    exact_dedup,
    hard_negatives,
    language_id,
    line_dedup,
    mixing,
    personal_data,
    phrases,
    secret_scan,
    simhash,
    token_counts,
    url_filter,
    warc,
)

CONTEXT_TOKENS = 1024

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Target shares of the training mix.  Sources of one language count alike.
DOMAIN_WEIGHTS = [("crawl", 0.3), ("collected", 0.7)]
# Weights count in proportion to the sum of those whose groups have documents.
OTHER_LANGUAGES = "other"  # documents without a language label, or with one that is not listed
LANGUAGE_WEIGHTS = [("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15), (OTHER_LANGUAGES, 0.02)]
CRAWL_SOURCES = ["src0"]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def _held_out(docs: DataFrame) -> Column:
    return F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Learns from the labelled documents that are not held out for testing."""
    return language_id.train(docs.filter(~_held_out(docs)))


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter, chosen by a checksum of the id, is held out from training."""
    docs = _table(spark, sf_dir, "documents")
    found = docs.select("doc_id", _held_out(docs).alias("held_out"), language_id.predict(docs["text"], language_model(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    docs = _table(spark, sf_dir, "documents")
    return exact_dedup.mark_copies(docs, columns=["doc_id"], digest_all=True)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context window."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(_table(spark, sf_dir, "documents"), path)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _digest_columns(spans: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts of the ``kinds``, a hash of their spans, and all spans as text."""
    return spans.select(
        F.col("id").alias("doc_id"),
        *[F.size(_of_kinds(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(personal_data.span_list(_of_kinds(*kinds)), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: those that patterns find, and those that a network adds."""
    docs = _table(spark, sf_dir, "documents")
    network = secret_scan.train_network(secret_scan.labelled_findings(docs))
    return _digest_columns(secret_scan.find_secrets(docs, network), ["assign", "access", "hex"])


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, sf_dir, "pages"), rules).withColumnRenamed("id", "page_id")


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    found = decontaminate.contained_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "containment")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and reads them back, one row for each capture."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, sf_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, keep_payload=False))
    page = F.col("response.record_id").substr(F.lit(len(warc.PAGE_URN) + 1), F.lit(20)).cast("long")
    first = F.col("response.refers_to").substr(F.lit(len(warc.PAGE_URN) + 1), F.lit(20)).cast("long")
    return captures.select(
        page.alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        first.alias("refers_to"),
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it is in."""
    groups = simhash.near_copy_groups(_table(spark, sf_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return _digest_columns(personal_data.personal_data(_table(spark, sf_dir, "documents")), ["email", "ip", "card", "phone"])


def mixing_plan(docs: DataFrame) -> tuple[dict[str, Column], list[DataFrame | None]]:
    """Levels and weights of the training mix: crawled or collected, then language, then source."""
    spark = docs.sparkSession
    domain = F.when(docs["source"].isin(CRAWL_SOURCES), "crawl").otherwise("collected")
    lang = F.when(docs["lang"].isin([known for known, _ in LANGUAGE_WEIGHTS]), docs["lang"]).otherwise(OTHER_LANGUAGES)
    languages = [(d, known, w) for d, _ in DOMAIN_WEIGHTS for known, w in LANGUAGE_WEIGHTS]
    weights = [
        spark.createDataFrame(DOMAIN_WEIGHTS, "domain string, weight double"),
        spark.createDataFrame(languages, "domain string, lang string, weight double"),
        None,
    ]
    return {"domain": domain, "lang": lang, "source": docs["source"]}, weights


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that make up a training mix as large as the corpus, and how often each is used."""
    docs = _table(spark, sf_dir, "documents")
    return mixing.mix(docs, *mixing_plan(docs), columns=["doc_id", "lang", "source"])


def embedding_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near misses of another label for every fiftieth embedding and each of its best matches.

    Components are rounded down to steps of 1/256.  Every seventh embedding gets
    the next label, so that some rows are labelled wrongly.
    """
    rows = _table(spark, sf_dir, "embeddings")
    label = F.when(rows["vec_id"] % 7 == 0, (rows["label"] + 1) % 10).otherwise(rows["label"])
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256)))
    whole = rows.select("vec_id", label.alias("label"), steps.alias("embedding"))
    return hard_negatives.mine_hard_negatives(whole, whole["vec_id"] % 50 == 0, "vec_id", "embedding")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten documents or more have."""
    left = line_dedup.drop_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of two or three words in each language."""
    return phrases.mine_phrases(_table(spark, sf_dir, "documents"))
