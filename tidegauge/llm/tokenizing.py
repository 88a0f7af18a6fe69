"""Convert texts to token ids with the ``tokenizers`` library, encoding each distinct word only once where possible."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidegauge.llm.batches import sizes_to_offsets, release_memory
from tidegauge.llm.words import split_on_whitespace

TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
CACHED_WORDS = 2_000_000
MAX_CACHE_BYTES = 64 << 20
WORDS_PER_LINE = 256
TEXTS_PER_CALL = 64
# Split words between a Latin letter and punctuation, so that "word", "word," and "word." share a cache entry.
_TRAILING_PUNCTUATION_PATTERN = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?])"

# Tokenizer pipeline steps whose effect does not cross a space or the punctuation boundary above.
_LOCAL_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_SPACE_DROPPING_SPLITS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def supports_per_word_encoding(definition: dict) -> bool:
    """Return whether encoding words and punctuation separately is guaranteed to match encoding the full text."""
    normalizers = _get_stage_steps(definition.get("normalizer"), "normalizers")
    pre_tokenizers = _get_stage_steps(definition.get("pre_tokenizer"), "pretokenizers")
    added_tokens = [token["content"] for token in definition.get("added_tokens", [])]
    return (
        all(
            step["type"] in _LOCAL_NORMALIZERS or step == _COLLAPSE_SPACES
            for step in normalizers
        )
        and any(step in _SPACE_DROPPING_SPLITS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(
            token.isalpha() or re.search(rf"\s|{_TRAILING_PUNCTUATION_PATTERN}", token)
            for token in added_tokens
        )
        and not definition["model"].get("dropout")
    )


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return [] if stage is None else stage.get(key, [stage])


class TextEncoder:
    """Encodes texts to the same ids as the ``tokenizers`` library, without special tokens, padding or truncation.

    Most words repeat, so results are kept in a bounded cache when the tokenizer supports per-word encoding.
    Broadcast the encoder so that each Python worker loads the tokenizer once and reuses its cache across tasks.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._is_wordwise = supports_per_word_encoding(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts are treated as empty."""
        ids = (
            _encode_by_word(texts, self._encode_punctuated)
            if self._is_wordwise
            else self._encode_each(texts.fill_null(""))
        )
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_ends(self) -> np.ndarray:
        """The ids of tokens with the end-of-word suffix, or an empty array if the model has no such suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        return np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ],
            np.uint32,
        )

    def _encode_punctuated(self, words: pa.Array) -> pa.Array:
        return _encode_by_word(
            pc.replace_substring_regex(words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"),
            self._encode_words,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Look up cache entries in the input words, so the hash table is built on the smaller side.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, self._encode_new(new_words)])
        ids = self._word_ids.take(cache_indices)
        if (
            len(self._words) > CACHED_WORDS
            or self._words.nbytes + self._word_ids.nbytes > MAX_CACHE_BYTES
        ):
            self._words, self._word_ids = words, ids
        return ids

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words.

        To amortize per-text overhead, alphabetic words are joined into lines, encoded, and split on end-of-word tokens.
        """
        if not len(self._word_ends):
            return self._encode_each(words)
        is_alpha = pc.utf8_is_alpha(words)
        alpha_words = words.filter(is_alpha).to_pylist()
        lines = [
            " ".join(alpha_words[start : start + WORDS_PER_LINE])
            for start in range(0, len(alpha_words), WORDS_PER_LINE)
        ]
        alpha_ids = self._encode_each(pa.array(lines, pa.large_string())).flatten()
        end_offsets = np.flatnonzero(np.isin(alpha_ids.to_numpy(), self._word_ends)) + 1
        # Every word has at least one end-of-word token, so equal counts mean that each has exactly one.
        if len(end_offsets) != len(alpha_words):
            return self._encode_each(words)
        non_alpha_ids = self._encode_each(words.filter(pc.invert(is_alpha)))
        encoded = pa.concat_arrays(
            [
                non_alpha_ids,
                pa.LargeListArray.from_arrays(np.append(0, end_offsets), alpha_ids),
            ]
        )
        return encoded.take(pc.sort_indices(pc.sort_indices(is_alpha)))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct whitespace-separated word once, then assemble the token ids for each text."""
    words = split_on_whitespace(texts)
    release_memory()
    ids = encode_words(words.vocabulary).take(words.codes)
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(ids.value_lengths().to_numpy())[words.offsets], ids.flatten()
    )
