"""Train a toxicity classifier chain on labelled documents and score a corpus with it."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidegauge.functions.columns import named, sum_columns, text
from tidegauge.llm.batches import (
    TEXT_BYTES,
    rebatch_by_text_size,
    to_list_array,
    parent_indices,
)
from tidegauge.llm.classifier_chain import (
    ClassifierChain,
    extract_features,
    extract_known_features,
)
from tidegauge.llm.frames import KEY_BYTES, select_id_and_text
from tidegauge.llm.logistic import SparseBinaryMatrix
from tidegauge.llm.words import split_words, extract_words
from tidegauge.operators.joins import broadcast_if_small
from tidegauge.operators.reshape import ensure_min_partitions
from tidegauge.workspace import materialize

THRESHOLD = 0.5
# Critical value at p = 0.001 for the likelihood-ratio test of independence between a feature and a category.
G_TEST_CRITICAL_VALUE = 10.83

# English words that are typical of each category of abuse.
SEED_WORDS = {
    "threat": ("kill", "murder", "shoot", "stab", "strangle", "lynch"),
    "insult": (
        "idiot",
        "idiots",
        "stupid",
        "moron",
        "dumb",
        "fool",
        "imbecile",
        "loser",
    ),
    "degradation": (
        "scum",
        "trash",
        "garbage",
        "filth",
        "vermin",
        "worthless",
        "disgusting",
        "subhuman",
    ),
}


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits. The feature matrix holds at most ``max_examples`` times ``max_cues`` values."""

    max_examples: int = 30_000
    max_cues: int = 4_096
    folds: int = 4


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] | None = None,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain on the labelled documents, sampling at most ``max_examples`` by id hash.

    ``categories`` are 0/1 columns of ``labels`` in chain order; the last is the overall toxicity label. If only that
    label is available, ``seed_words`` prepends weakly labelled categories: an example is positive for one if it is
    toxic and contains one of its seed words. Seeds only categorize toxic examples; toxicity itself is learned from the
    labels alone.

    Label rows with a null id or category are dropped. Duplicate texts are merged into one example, which is positive if
    any duplicate is. With no positive examples, the chain flags nothing as toxic.
    """
    if training.folds < 2:
        raise ValueError("Out-of-fold predictions need at least two folds")
    seed_words = seed_words or {}
    examples = _examples(
        select_id_and_text(docs, id_column, text_column),
        labels,
        id_column,
        categories,
        training,
    )
    examples = materialize(
        examples.withColumn(
            "labels", _with_seeded_categories(list(seed_words.values()))
        )
    )
    category_names = [*seed_words, *categories]
    features, fold_masks = _select_features(examples, len(category_names), training)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            matrix = extract_known_features(batch["text"], features)
            indices = to_list_array(
                np.bincount(matrix.docs, minlength=len(batch)),
                matrix.cues.astype(np.int32),
            )
            yield batch.select(["key", "fold", "labels"]).append_column("cues", indices)

    sample = examples.mapInArrow(
        featurize, "key long, fold long, labels array<boolean>, cues array<int>"
    ).toArrow()
    sample = sample.sort_by("key")
    indices = sample["cues"].combine_chunks()
    matrix = SparseBinaryMatrix(
        parent_indices(indices.value_lengths().to_numpy()),
        indices.flatten().to_numpy(),
        (len(sample), len(features)),
    )
    targets = _label_matrix(sample["labels"].combine_chunks(), len(category_names))
    return ClassifierChain.fit(
        category_names, features, matrix, targets, sample["fold"].to_numpy(), fold_masks
    )[0]


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    text_column: str = "text",
    output_column: str = "toxicity",
) -> DataFrame:
    """Add a struct column of per-category probabilities, computed from the full text without a shuffle.

    Rows are scored independently; a null or empty text is scored as having no features. An existing ``output_column``
    is replaced, and all other columns pass through.
    """
    return ensure_min_partitions(docs).withColumn(
        output_column, _predict_probabilities(chain, text(text_column))
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep only the rows whose probability for the chain's last category is below the threshold."""
    return ensure_min_partitions(docs).filter(
        _predict_probabilities(chain, text(text_column))[chain.categories[-1]]
        < threshold
    )


def _predict_probabilities(chain: ClassifierChain, texts: Column) -> Column:
    @F.arrow_udf(
        StructType([StructField(name, DoubleType()) for name in chain.categories])
    )
    def score(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch([texts], ["text"])])
        probabilities = np.concatenate(
            [chain.probabilities(batch["text"]) for batch in batches]
        )
        return pa.StructArray.from_arrays(list(probabilities.T), chain.categories)

    return score(texts)


def _examples(
    texts: DataFrame,
    labels: DataFrame,
    id_column: str,
    categories: Sequence[str],
    training: TrainingConfig,
) -> DataFrame:
    flags = [f"is_{i}" for i in range(len(categories))]
    any_positive = [F.max(flag).alias(flag) for flag in flags]
    sampled_labels = (
        labels.select(
            named(id_column).cast("long"),
            *(named(name).cast("boolean") for name in categories),
        )
        .toDF("doc_id", *flags)
        .dropna()
        .groupBy("doc_id")
        .agg(*any_positive)
        .orderBy(F.xxhash64("doc_id"))
        .limit(training.max_examples)
    )
    return (
        texts.join(
            broadcast_if_small(
                sampled_labels, training.max_examples * KEY_BYTES * len(flags)
            ),
            "doc_id",
        )
        .groupBy(F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
        .agg(F.min("text").alias("text"), *any_positive)
        .select(
            "key",
            F.pmod("key", F.lit(training.folds)).alias("fold"),
            "text",
            F.array(*flags).alias("labels"),
        )
    )


def _with_seeded_categories(seed_lists: Sequence[Sequence[str]]) -> Column:
    seeds = [
        pa.array(extract_words(" ".join(words)), pa.string()) for words in seed_lists
    ]

    @F.arrow_udf("array<boolean>")
    def match_seed_words(texts: pa.Array) -> pa.Array:
        matches = []
        for batch in rebatch_by_text_size([pa.record_batch([texts], ["text"])]):
            words = split_words(batch["text"])
            matches.append(np.zeros((len(batch), len(seeds)), bool))
            for category, seed in enumerate(seeds):
                matches[-1][
                    parent_indices(words.counts)[
                        np.isin(words.codes, words.codes_of(seed))
                    ],
                    category,
                ] = True
        return to_list_array(
            np.full(len(texts), len(seeds)), np.concatenate(matches).ravel()
        )

    toxic_text = F.when(F.element_at("labels", -1), F.col("text"))
    return (
        F.concat(match_seed_words(toxic_text), "labels") if seeds else F.col("labels")
    )


def _label_matrix(labels: pa.ListArray, n_categories: int) -> np.ndarray:
    return labels.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_categories)


def _select_features(
    examples: DataFrame, n_categories: int, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by G statistic, and masks of those that are significant with each fold held out.

    A single aggregation counts each feature per fold, over all examples and over each category's positives.
    """
    shape = (training.folds, 1 + n_categories)
    columns = [f"n_{i}" for i in range(shape[0] * shape[1])]

    def count_by_fold(
        batch: pa.RecordBatch, docs: np.ndarray, features: np.ndarray, n_features: int
    ) -> np.ndarray:
        bin_ids = features * training.folds + batch["fold"].to_numpy()[docs]
        subsets = [
            bin_ids,
            *(
                bin_ids[label[docs]]
                for label in _label_matrix(batch["labels"], n_categories).T
            ),
        ]
        counts = [
            np.bincount(subset, minlength=n_features * training.folds).astype(np.int32)
            for subset in subsets
        ]
        return np.column_stack(counts).reshape(n_features, *shape)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, TEXT_BYTES // 2):
            features, matrix = extract_features(batch["text"])
            counts = count_by_fold(
                batch, matrix.docs, matrix.cues, len(features)
            ).reshape(len(features), len(columns))
            yield pa.record_batch([features, *counts.T], names=["cue", *columns])

    totals = np.zeros(shape, np.int64)
    for label_batch in examples.select("fold", "labels").toArrow().to_batches():
        totals += count_by_fold(
            label_batch,
            np.arange(len(label_batch)),
            np.zeros(len(label_batch), np.int64),
            1,
        )[0]

    def score_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.column_stack(
                [batch[name].to_numpy() for name in columns]
            ).reshape(-1, *shape)
            g_scores = _g_statistic(
                _leave_one_fold_out_counts(counts),
                _leave_one_fold_out_counts(totals[None]),
            )
            score_lists = to_list_array(
                np.full(len(batch), g_scores.shape[1]), g_scores.ravel()
            )
            yield pa.record_batch(
                [batch["cue"], score_lists], names=["cue", "evidence"]
            )

    positive_columns = [name for i, name in enumerate(columns) if i % shape[1]]
    max_score = F.array_max("evidence")
    selected = (
        examples.mapInArrow(
            count_features, f"cue long, {', '.join(f'{name} int' for name in columns)}"
        )
        .groupBy("cue")
        .agg(*sum_columns(*columns))
        .filter(F.greatest(*positive_columns) > 0)
        .mapInArrow(score_features, "cue long, evidence array<double>")
        .filter(max_score >= G_TEST_CRITICAL_VALUE)
        .orderBy(max_score.desc(), "cue")
        .limit(training.max_cues)
        .collect()
    )
    selected.sort()
    g_scores = np.array([row["evidence"] for row in selected]).reshape(
        -1, training.folds + 1
    )
    return (
        np.array([row["cue"] for row in selected], np.int64),
        g_scores.T >= G_TEST_CRITICAL_VALUE,
    )


def _leave_one_fold_out_counts(counts: np.ndarray) -> np.ndarray:
    overall = counts.sum(axis=1, keepdims=True)
    return np.concatenate([overall - counts, overall], axis=1).astype(float)


def _g_statistic(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each feature's maximum G statistic (Dunning, 1993) over the categories whose odds it at least triples."""
    doc_freq = counts[..., :1]
    pos_freq = counts[..., 1:]
    n_docs = totals[..., :1]
    n_pos = totals[..., 1:]

    def log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        outcome_counts = (successes, trials - successes)
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(trials, 1))
            for count in outcome_counts
        )

    alt_log_likelihood = log_likelihood(pos_freq, doc_freq) + log_likelihood(
        n_pos - pos_freq, n_docs - doc_freq
    )
    raises_odds = pos_freq * (n_docs - n_pos) >= 3 * (doc_freq - pos_freq) * n_pos
    return (2 * (alt_log_likelihood - log_likelihood(n_pos, n_docs)) * raises_odds).max(
        axis=2
    )
