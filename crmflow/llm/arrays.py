"""Views of Arrow batches as the flat NumPy arrays that tasks compute on."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Words:
    """The words of several texts: text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Split at spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
        pieces = pc.ascii_split_whitespace(texts)
        flat = pieces.flatten()
        # White space at either end of a text leaves an empty piece there.
        filled = pc.binary_length(flat).to_numpy() > 0
        offsets = pieces.offsets.to_numpy()
        offsets = offsets - np.searchsorted(np.flatnonzero(~filled), offsets)
        encoded = flat.filter(filled).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """For each word, a signed 64-bit hash that depends on nothing but its spelling."""
        spellings = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        return hashes.view(np.int64)[self.codes]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run of values between two offsets; 0 for an empty run."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, by sorting, which is several times faster for integers."""
    ordered = np.sort(values)
    is_new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_new[1:])
    return ordered.compress(is_new)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The runs of values between the offsets, as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def concat_selected_lists(
    lists: pa.ListArray, picks: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """For each run of picks between two offsets, the picked lists joined end to end."""
    picked = lists.take(picks)
    return to_list_array(picked.values, picked.offsets.to_numpy()[offsets])


def interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """The values of ``first`` in the marked places and those of ``second`` in the others."""
    places = (
        np.where(is_first, is_first.cumsum(), len(first) + (~is_first).cumsum()) - 1
    )
    return pa.concat_arrays([first, second]).take(places)


def utf8_bytes(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words end to end, and the offsets of the words in them."""
    joined = pc.binary_join(to_list_array(words, np.array([0, len(words)])), "")[
        0
    ].as_buffer()
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        pc.binary_length(words).to_numpy()
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros to the given width."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
