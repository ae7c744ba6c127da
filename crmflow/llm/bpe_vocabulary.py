"""Pre-tokenization, merging and decoding rules loaded from a word-level BPE tokenizer file."""

import heapq
import json
from collections.abc import Sequence
from functools import cached_property
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

from crmflow.llm.arrays import to_list_array, interleave, lengths_to_offsets, utf8_bytes

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Text below the combining marks (U+0300) is already NFC and is stable across Unicode versions.
_NON_LATIN_PATTERN = r"[^\x00-\x{02FF}]"
# Standard word pattern: English contractions, letter runs, single digits and symbol runs.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The fast path handles only Latin text with no whitespace, apostrophes or uppercase letters
# whose lowercase form falls outside the Latin range.
_SLOW_PATH_PATTERN = r"[^!-&(-~\xA1-\x{02FF}]|[İȺȾ]"
_SIGN, _LETTER, _DIGIT = range(3)
_CHAR_CLASSES = np.array(
    [
        {"L": _LETTER, "N": _DIGIT}.get(category(chr(codepoint))[0], _SIGN)
        for codepoint in range(0x300)
    ],
    np.uint8,
)
# Words up to this many bytes use the vectorized merge; longer words use a per-word heap.
_SHORT_WORD_BYTES = 40


class Vocabulary:
    """A byte-level BPE with end-of-word suffixes that lowercases input and drops whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        pattern = _extract_word_pattern(config)
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special_ids).items()
        }
        self._tokens = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        )

        self._latin_words = regex.compile(pattern)
        self._normalizer = Tokenizer.from_str(tokenizer_json).normalizer
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        alphabet = [
            chr(256 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._ending_ids = np.array([vocab[char + suffix] for char in alphabet])

        # Pack each ID pair into one integer. The last entry is a sentinel for "no merge".
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges] + [1 << 62]
        )
        self._merged_ids = np.array([vocab[left + right] for left, right in merges])
        self._pair_ranks = np.argsort(pairs)
        self._pairs = pairs[self._pair_ranks]

    def split(self, chunks: pa.StringArray) -> pa.ListArray:
        """Split chunks into normalized words and special tokens, which never span whitespace."""
        needs_slow_path = self._holding(chunks, _SLOW_PATH_PATTERN) | (
            self._latin_words.pattern != _PRETOKENIZER_PATTERN
        )
        return interleave(
            needs_slow_path,
            self._split_each(chunks.filter(needs_slow_path)),
            _pretokenize_chunks(chunks.filter(~needs_slow_path)),
        )

    def merge(self, words: pa.StringArray) -> pa.ListArray:
        """Encode non-empty words as token IDs, merging the leftmost best-ranked pair first."""
        data, offsets = utf8_bytes(words)
        symbols = self._inner_ids[data]
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] = self._ending_ids[data[offsets[1:] - 1]]
        # Each word's token IDs are written starting at its byte offset.
        merged = np.full(len(data), -1, np.int32)
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            merged[span] = self._merge_long_word(symbols[span])

        # Batch words into matrices by symbol count. Each merge moves a word to the next batch.
        starts = np.zeros(0, int)
        batch = np.zeros((0, _SHORT_WORD_BYTES), int)
        for length in range(_SHORT_WORD_BYTES, 0, -1):
            columns = np.arange(length)
            new_starts = offsets[:-1][lengths == length]
            starts = np.concatenate([starts, new_starts])
            batch = np.vstack([batch, symbols[new_starts[:, None] + columns]])
            ranks = np.full(batch.shape, len(self._merged_ids))
            ranks[:, :-1] = self._rank(batch[:, :-1], batch[:, 1:])
            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks.min(axis=1)
            done = best_ranks == len(self._merged_ids)
            merged[starts[done, None] + columns] = batch[done]
            starts = starts[~done]
            batch = batch[~done]
            merge_pos = merge_pos[~done]
            batch = np.where(
                columns[:-1] < merge_pos[:, None], batch[:, :-1], batch[:, 1:]
            )
            batch[np.arange(len(batch)), merge_pos] = self._merged_ids[
                best_ranks[~done]
            ]
        token_positions = np.flatnonzero(merged >= 0)
        return to_list_array(
            merged[token_positions], token_positions.searchsorted(offsets)
        )

    def spell(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each ID list to space-separated tokens, skipping null and unknown IDs."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        in_vocab = (ids >= 0) & (ids < len(self._tokens))
        offsets -= np.flatnonzero(~in_vocab).searchsorted(offsets)
        return pc.binary_join(
            to_list_array(self._tokens.take(ids[in_vocab]), offsets), " "
        )

    def _holding(self, chunks: pa.StringArray, pattern: str) -> np.ndarray:
        """Return a mask of the chunks that contain a pattern match or a special token."""
        combined_pattern = "|".join(
            [pattern, *(rf"\Q{token}\E" for token in self.special_ids)]
        )
        return pc.match_substring_regex(chunks, combined_pattern).to_numpy(
            zero_copy_only=False
        )

    def _split_each(self, chunks: pa.StringArray) -> pa.ListArray:
        fallback_mask = self._holding(chunks, _NON_LATIN_PATTERN).tolist()
        find_words = self._latin_words.findall
        words = [
            self._split_any(chunk) if needs_fallback else find_words(chunk.lower())
            for chunk, needs_fallback in zip(
                chunks.to_pylist(), fallback_mask, strict=True
            )
        ]
        return pa.array(words, pa.list_(pa.string()))

    def _split_any(self, chunk: str) -> list[str]:
        words = []
        for part in self._special.split(chunk):
            if part in self.special_ids:
                words.append(part)
            else:
                pretokens = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                words.extend(word for word, _ in pretokens)
        return words

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return self._pair_ranks[np.where(self._pairs[indices] == pairs, indices, -1)]

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        """Merge ranks as a dict, which is much faster than an array for single-pair lookups."""
        return dict(zip(self._pairs.tolist(), self._pair_ranks.tolist(), strict=True))

    def _merge_long_word(self, initial_ids: np.ndarray) -> Sequence[int]:
        """Apply all merges to one word and return its symbols, with -1 at removed positions."""
        symbols = initial_ids.tolist()
        length = len(initial_ids)
        no_merge_rank = len(self._merged_ids)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        ranks = [*self._rank(initial_ids[:-1], initial_ids[1:]).tolist(), no_merge_rank]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != no_merge_rank]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self._merged_ids[rank]), -1
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            ranks[pos] = ranks[removed_pos] = no_merge_rank
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < length:
                    pair = symbols[left] << 32 | symbols[next_pos[left]]
                    ranks[left] = self._rank_by_pair.get(pair, no_merge_rank)
                    if ranks[left] != no_merge_rank:
                        heapq.heappush(heap, (ranks[left], left))
        return symbols


def _pretokenize_chunks(chunks: pa.StringArray) -> pa.ListArray:
    """Lowercase chunks in bulk and split them at digits and character class boundaries."""
    data, offsets = utf8_bytes(pc.utf8_lower(chunks))
    char_classes = _CHAR_CLASSES.take(
        np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1][data & 0xC0 != 0x80] = (char_classes == _DIGIT) | (
        char_classes != np.roll(char_classes, 1)
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return to_list_array(words, bounds.searchsorted(offsets))


def _extract_word_pattern(config: dict) -> str:
    """Validate that the tokenizer config is supported and return its pre-tokenizer regex."""
    match config:
        case {
            "normalizer": {"normalizers": normalizers},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {
                "type": "BPE",
                "dropout": None,
                "continuing_subword_prefix": None | "",
                "end_of_word_suffix": str(),
            },
            "decoder": None,
        } if (
            normalizers == _NORMALIZERS
        ):
            return pattern
    raise ValueError(
        "Expected a lower-casing byte-level BPE with word ends and no decoder"
    )
