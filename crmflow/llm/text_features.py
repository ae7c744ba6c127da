"""Quality classifier inputs: text statistics for labeling and hashed features for scoring."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crmflow.llm.arrays import Words, lengths_to_offsets, sum_segments, utf8_bytes

MEASURES = (
    "words",
    "characters",
    "letters",
    "capitals",
    "symbols",
    "lettered_words",
    "short_words",
    "cluttered_words",
    "sentence_ends",
    "repeated_words",
    "distinct_words",
    "top_word_count",
)
FEATURE_BITS = 16

_SYMBOL, _STOP, _DIGIT, _LETTER, _CAPITAL = range(5)
_SENTENCE_ENDS = ".!?…。！？"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def measure_texts(texts: pa.StringArray) -> pa.StructArray:
    """Compute the ``MEASURES`` for each text. Character counts exclude whitespace."""
    words = Words.of(texts)
    char_stats = _compute_char_stats(words.vocabulary)
    word_stats = {
        **{
            name: char_stats[name]
            for name in ("characters", "letters", "capitals", "symbols")
        },
        "lettered_words": char_stats["letters"] > 0,
        "short_words": (char_stats["letters"] > 0) & (char_stats["characters"] <= 4),
        "cluttered_words": char_stats["symbols"]
        >= np.minimum(char_stats["characters"], 2),
        "sentence_ends": char_stats["last"] == _STOP,
    }
    measures = {
        name: sum_segments(value[words.codes], words.offsets)
        for name, value in word_stats.items()
    }
    measures["words"] = words.counts
    measures["repeated_words"] = sum_segments(
        _lag_within_text(words, words.codes) == words.codes, words.offsets
    )

    text_word_keys, counts = np.unique(
        words.owners << 32 | words.codes, return_counts=True
    )
    measures["distinct_words"] = np.bincount(text_word_keys >> 32, minlength=len(texts))
    measures["top_word_count"] = np.zeros(len(texts), np.int64)
    np.maximum.at(measures["top_word_count"], text_word_keys >> 32, counts)
    return pa.StructArray.from_arrays([measures[name] for name in MEASURES], MEASURES)


def extract_word_features(words: Words) -> np.ndarray:
    """Return three hashed features per word: identity, shape and transition from the previous word.

    The shape encodes the classes of the first and last characters, the symbol count, whether there
    are multiple uppercase letters, and the bucketed length.
    """
    char_stats = _compute_char_stats(words.vocabulary)
    coarse_shape = (
        char_stats["first"].astype(np.int32)
        | char_stats["last"] << 3
        | np.minimum(char_stats["symbols"], 3) << 6
        | (char_stats["capitals"] > 1) << 8
    )
    shape = (coarse_shape | np.minimum(char_stats["characters"] // 2, 7) << 9)[
        words.codes
    ]
    coarse_shape = coarse_shape[words.codes]
    shape_bigram = _lag_within_text(words, coarse_shape) << 9 | coarse_shape
    shape_bigram[_lag_within_text(words, words.codes) == words.codes] = 1 << 18
    feature_keys = np.stack([words.hashes(), 2 * shape, 2 * shape_bigram + 1]).view(
        np.uint64
    )
    return (feature_keys * _HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)).view(
        np.int64
    )


def _compute_char_stats(vocabulary: pa.StringArray) -> dict[str, np.ndarray]:
    """Return each word's character class counts and the classes of its first and last characters."""
    utf32_bytes = utf8_bytes(vocabulary)[0].tobytes().decode().encode("utf-32-le")
    char_classes = _build_char_class_table().take(np.frombuffer(utf32_bytes, np.uint32))
    lengths = pc.utf8_length(vocabulary).to_numpy()
    offsets = lengths_to_offsets(lengths)
    return {
        "characters": lengths,
        "letters": sum_segments(char_classes >= _LETTER, offsets, np.int32),
        "capitals": sum_segments(char_classes == _CAPITAL, offsets, np.int32),
        "symbols": sum_segments(char_classes <= _STOP, offsets, np.int32),
        "first": char_classes[offsets[:-1]],
        "last": char_classes[offsets[1:] - 1],
    }


def _lag_within_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Return the previous word's value for each word, or -1 for the first word of a text."""
    shifted = np.roll(values, 1)
    shifted[words.offsets[:-1][words.counts > 0]] = -1
    return shifted


@cache
def _build_char_class_table() -> np.ndarray:
    """Map every code point to its character class. Combining marks count as letters."""
    class_by_category = {"L": _LETTER, "M": _LETTER, "N": _DIGIT}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    char_classes = np.fromiter(
        (
            (
                _CAPITAL
                if category == "Lu"
                else class_by_category.get(category[0], _SYMBOL)
            )
            for category in categories
        ),
        np.uint8,
    )
    char_classes[[ord(char) for char in _SENTENCE_ENDS]] = _STOP
    return char_classes
