"""Five-stage pipeline that converts raw documents to training tokens. Each stage consumes the previous stage's output.

Every stage takes a SparkSession, a documents DataFrame and the input table directory. All but the last preserve the
input schema, including extra columns. Null text is treated as empty, and empty input produces empty output.

    python corpus_pipeline.py --data TABLES --output STORE
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegauge.functions.columns import sum_columns
from tidegauge.llm import queries
from tidegauge.llm.decontamination import drop_contaminated
from tidegauge.llm.frames import exclude_ids
from tidegauge.llm.near_duplicates import drop_near_duplicates
from tidegauge.llm.toxicity import drop_toxic
from tidegauge.queries.catalog import table
from tidegauge.session import build_session
from tidegauge.workspace import materialize

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a classifier chain trained on the labelled documents. Rows are classified independently."""
    return drop_toxic(docs, queries.toxicity_chain(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id per group of exact and near duplicates.

    Empty texts are duplicates of each other. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, along with all rows that have the same id."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to half of the tokens, flattening the source, language and topic distributions.

    A null source or language is its own category. Rows with the same id, including null, are kept or dropped together.
    """
    return exclude_ids(
        docs, queries.flattened_mixture(docs).filter("copies = 0"), "doc_id"
    )


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write documents as compressed token ids and return a digest of each row read back, including duplicates."""
    return queries.stored_token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    return _apply_stages(STAGES, spark, sf_dir)


def build_token_store(
    spark: SparkSession, sf_dir: str, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run the pipeline, write the token store to ``path`` for training, and return its manifest."""
    return queries.store_tokens(
        _apply_stages(STAGES[:-1], spark, sf_dir), path, tokenizer_dir
    )


def _apply_stages(
    stages: Sequence[Stage], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build a token store and print its document, token and byte counts as JSON."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a store of training tokens."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="folder for the token store")
    parser.add_argument(
        "--tokenizer-dir",
        help=f"folder with {queries.TOKENIZER}; by default TOKENIZER_DIR",
    )
    args = parser.parse_args(argv)
    manifest = build_token_store(
        build_session(), args.data, args.output, args.tokenizer_dir
    )
    print(
        json.dumps(
            manifest.agg(*sum_columns("n_docs", "n_tokens", "n_bytes"))
            .fillna(0)
            .first()
            .asDict()
        )
    )


if __name__ == "__main__":
    main()
