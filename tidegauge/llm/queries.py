"""Queries that run the corpus operators with production settings on the tables in a data directory.

    documents   doc_id, text, lang, source, n_chars
    labels      doc_id, quality, toxic, for a subset of the documents
    benchmark   item_id, text
    pages       page_id, url, html
    embeddings  vec_id, embedding

Each query takes a Spark session and the data directory. Output files are written to the shared checkpoint directory.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.llm.boilerplate import drop_boilerplate
from tidegauge.llm.classifier_chain import ClassifierChain
from tidegauge.llm.decontamination import contamination_report, build_temp_index
from tidegauge.llm.html_text import extract_host, extract_visible_text
from tidegauge.llm.license_catalog import KEY_PHRASES
from tidegauge.llm.licenses import scan_licenses
from tidegauge.llm.mixing import Mixture, mix
from tidegauge.llm.near_duplicates import duplicate_classes
from tidegauge.llm.neighbours import CrossPolytopeIndex
from tidegauge.llm.token_store import read_token_store, write_token_store
from tidegauge.llm.topics import size_and_topic
from tidegauge.llm.toxicity import (
    SEED_WORDS,
    THRESHOLD,
    score_toxicity,
    train_toxicity_chain,
)
from tidegauge.llm.web_archive import archive_pages, read_pages
from tidegauge.operators.reshape import ensure_min_partitions
from tidegauge.queries.catalog import table
from tidegauge.workspace import materialize, scratch_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
# Sample half of the tokens, with each dimension's target shares proportional to the square root of its corpus shares.
FLATTENED_MIXTURE = Mixture({"source": 0.5, "lang": 0.5, "topic": 0.5}, budget=0.5)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and return a digest per document."""
    return stored_token_digests(table(spark, data_dir, "documents"))


def store_tokens(
    docs: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as a token store at ``path``, and return its manifest.

    ``tokenizer_dir`` defaults to the local directory in the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    return write_token_store(docs, path, storage.join(tokenizer_dir, TOKENIZER), END_ID)


def stored_token_digests(docs: DataFrame) -> DataFrame:
    """Write a token store, read it back and return each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    path = scratch_dir(docs.sparkSession, "tokens")
    store_tokens(docs, path)
    tokens = read_token_store(docs.sparkSession, path, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling rates that flatten the source, language and topic distributions, and sample the documents."""
    return flattened_mixture(table(spark, data_dir, "documents"))


def flattened_mixture(docs: DataFrame) -> DataFrame:
    """Return each document's dimensions, ``n_tokens``, ``sampling_rate`` and ``copies`` under ``FLATTENED_MIXTURE``."""
    annotated = ensure_min_partitions(docs).select(
        "doc_id", "source", "lang", size_and_topic(F.col("text")).alias("text")
    )
    return mix(
        materialize(
            annotated.select("doc_id", "source", "lang", "text.topic", "text.n_tokens")
        ),
        FLATTENED_MIXTURE,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, using five-word shingles and a similarity threshold of 0.8."""
    return duplicate_classes(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives with deduplicated payloads, then read them back and return per-page metadata."""
    path = scratch_dir(spark, "archives")
    archive_pages(table(spark, data_dir, "pages"), path)
    return read_pages(spark, path).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's text and remove lines that appear on more than 1% of its host's pages."""
    pages = ensure_min_partitions(table(spark, data_dir, "pages"))
    texts = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_visible_text(F.col("html")).alias("text"),
    )
    return drop_boilerplate(materialize(texts))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = table(spark, data_dir, "embeddings")
    return CrossPolytopeIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the labelled documents: the seeded abuse categories, then overall toxicity."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    return train_toxicity_chain(docs, labels, ["toxic"], SEED_WORDS)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``is_toxic`` flag and its overall and per-category toxicity probabilities."""
    scored = score_toxicity(
        table(spark, data_dir, "documents"), toxicity_chain(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        (F.col("toxicity.toxic") >= THRESHOLD).alias("is_toxic"),
        *(
            F.col("toxicity")[category].alias(f"p_{category}")
            for category in ("toxic", *SEED_WORDS)
        ),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    index = build_temp_index(table(spark, data_dir, "documents"))
    return contamination_report(index, table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes, and locate the key phrase matches."""
    scanned = scan_licenses(table(spark, data_dir, "documents")).select(
        "doc_id", "licenses.*"
    )
    phrases = F.filter(
        "matches",
        lambda match: match["template"].isin([phrase.name for phrase in KEY_PHRASES]),
    )
    return scanned.withColumn("phrases", phrases).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        _format_distinct_values("phrases.label").alias("base_labels"),
        _format_distinct_values("matches.label").alias("labels"),
        F.col("coverage").alias("score"),
    )


def _format_distinct_values(array_column: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(array_column)), ",")
