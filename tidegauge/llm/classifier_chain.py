"""Classifier chain (Read et al., 2011): one linear model per category, with earlier predictions as extra inputs.

A stem is a word or its first few bytes, which generalise to other forms of the word. Each stem has two binary features:
whether it occurs in a text and whether it occurs more than once, which separates sustained from incidental use.
Features are not normalised by length, so a single insult is not diluted by a long text.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidegauge.llm.batches import distinct, parent_indices, run_starts
from tidegauge.llm.logistic import LinearModel, SparseBinaryMatrix
from tidegauge.llm.words import Words, split_words

PREFIX_BYTES = (4, 5, 6, 7, 8)
# A feature is identified by its stem's hash, with the lowest bit set if the stem must occur more than once.
REPEATED_BIT = 1


def extract_features(texts: pa.Array) -> tuple[np.ndarray, SparseBinaryMatrix]:
    """Return the sorted hashes of all features in ``texts`` and the document-feature matrix."""
    words = split_words(texts)
    word_stems = _stem_hashes(words)
    stems, stem_indices = np.unique(word_stems.ravel(), return_inverse=True)
    docs, feature_indices = _occurrences(words, stem_indices.reshape(word_stems.shape))
    is_used = np.bincount(feature_indices, minlength=2 * len(stems)) > 0
    features = _stems_to_features(stems)[is_used]
    return features, SparseBinaryMatrix(
        docs, np.cumsum(is_used)[feature_indices] - 1, (len(texts), len(features))
    )


def extract_known_features(texts: pa.Array, features: np.ndarray) -> SparseBinaryMatrix:
    """Return the document-feature matrix for the given feature hashes, which must be in ascending order."""
    words = split_words(texts)
    stems = distinct(features & ~REPEATED_BIT)
    docs, feature_indices = _occurrences(
        words, _lookup_indices(_stem_hashes(words), stems)
    )
    columns = _lookup_indices(_stems_to_features(stems), features)[feature_indices]
    return SparseBinaryMatrix(
        docs[columns >= 0], columns[columns >= 0], (len(texts), len(features))
    )


def _stem_hashes(words: Words) -> np.ndarray:
    return words.hashes(*PREFIX_BYTES).view(np.int64) & ~REPEATED_BIT


def _stems_to_features(stems: np.ndarray) -> np.ndarray:
    return np.column_stack([stems, stems | REPEATED_BIT]).ravel()


def _lookup_indices(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_array``, or -1 if it is missing."""
    indices = np.searchsorted(sorted_array, values)
    return np.where(
        (indices < len(sorted_array)) & (np.append(sorted_array, 0)[indices] == values),
        indices,
        -1,
    )


def _occurrences(
    words: Words, stem_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired document indices and ``_stems_to_features`` indices, given each word's ``stem_indices``."""
    # A short word equals its longer prefixes, so mask those to avoid counting it more than once.
    stem_indices = np.vstack(
        [
            stem_indices[0],
            np.where(stem_indices[1:] == stem_indices[0], -1, stem_indices[1:]),
        ]
    )
    has_known_stem = (stem_indices >= 0).any(axis=0)[words.codes]
    word_keys = _encode_repeats(
        parent_indices(words.counts)[has_known_stem] << 32
        | words.codes[has_known_stem] << 1
    )
    occurrence_stems = stem_indices[:, (word_keys & 0xFFFFFFFF) >> 1]
    feature_keys = _encode_repeats(
        (word_keys >> 32 << 32 | occurrence_stems << 1)[occurrence_stems >= 0]
    )
    return feature_keys >> 32, feature_keys & 0xFFFFFFFF


def _encode_repeats(even_keys: np.ndarray) -> np.ndarray:
    """Deduplicate keys, adding a copy with ``REPEATED_BIT`` set for each key that occurs more than once."""
    keys = np.sort(even_keys)
    keys[1:] |= REPEATED_BIT * (keys[1:] == keys[:-1])
    return keys[run_starts(keys)]


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: ``categories`` in prediction order, their ``models``, and the input feature hashes (``cues``)."""

    categories: tuple[str, ...]
    cues: np.ndarray
    models: tuple[LinearModel, ...]

    @classmethod
    def fit(
        cls,
        categories: Sequence[str],
        features: np.ndarray,
        matrix: SparseBinaryMatrix,
        labels: np.ndarray,
        folds: np.ndarray,
        feature_masks: np.ndarray,
    ) -> tuple[ClassifierChain, np.ndarray]:
        """Fit the chain and return it with every example's out-of-fold probabilities.

        Later models are trained on out-of-fold probabilities to avoid label leakage, so they learn how reliable the
        earlier predictions are on unseen text. ``feature_masks`` has one row per fold, marking the features selected
        without that fold, and a final row marking those selected from all examples.
        """
        out_of_fold, models = np.zeros(labels.shape), []
        for i, label in enumerate(labels.T):
            prev_probs = out_of_fold[:, :i]
            for fold, selected in enumerate(feature_masks):
                held_out = folds == fold
                model = LinearModel.fit(
                    matrix.restricted(~held_out, selected),
                    prev_probs[~held_out],
                    label[~held_out],
                )
                out_of_fold[held_out, i] = model.probabilities(matrix, prev_probs)[
                    held_out
                ]
            models.append(model)
        return cls(tuple(categories), features, tuple(models)), out_of_fold

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict probabilities, with one row per text and one column per category."""
        matrix = extract_known_features(texts, self.cues)
        probs = np.zeros((len(texts), len(self.models)))
        for i, model in enumerate(self.models):
            probs[:, i] = model.probabilities(matrix, probs[:, :i])
        return probs

    def to_json(self) -> str:
        """Serialise the chain to a JSON string that ``from_json`` can load."""
        models = [
            [model.cue_weights.tolist(), model.input_weights.tolist(), model.intercept]
            for model in self.models
        ]
        return json.dumps(
            {
                "categories": self.categories,
                "cues": self.cues.tolist(),
                "models": models,
            }
        )

    @classmethod
    def from_json(cls, json_str: str) -> ClassifierChain:
        """Deserialise a chain written by ``to_json``."""
        data = json.loads(json_str)
        models = (
            LinearModel(np.array(weights), np.array(inputs), bias)
            for weights, inputs, bias in data["models"]
        )
        return cls(
            tuple(data["categories"]), np.array(data["cues"], np.int64), tuple(models)
        )
