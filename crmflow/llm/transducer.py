"""A word-to-token-ids lexicon, stored as a minimal acyclic finite-state transducer (FST).

Arcs consume the bytes of a word and emit token ids as soon as all words with that prefix share
them. States with identical arcs and outputs are deduplicated, so words share both prefixes and
suffixes. The FST is a flat file of 32-bit integers that is searched in place, so all workers on a
machine share one memory-mapped copy.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa

from crmflow.llm.arrays import (
    to_list_array,
    concat_selected_lists,
    lengths_to_offsets,
    utf8_bytes,
)

_INTEGER = np.dtype("<i4")
_NUM_SECTIONS = 6
_NOT_FINAL = -1
# Appended after the last arc so that a binary search never returns an out-of-bounds index.
_MAX_SENTINEL = np.iinfo(_INTEGER).max

TokenIds = tuple[int, ...]


def compile_lexicon(entries: Mapping[str, Sequence[int]]) -> bytes:
    """Build a serialized ``Lexicon``, adding words in sorted order and minimizing incrementally."""
    states: dict[tuple, int] = {}
    path, previous_word = [_UncompiledState()], b""

    def freeze_to_depth(depth: int) -> None:
        while len(path) > depth:
            state = path.pop()
            state_id = states.setdefault(
                (state.final, *map(tuple, state.arcs)), len(states)
            )
            if path:
                path[-1].arcs[-1].append(state_id)

    for word, ids in sorted(
        (word.encode(), tuple(ids)) for word, ids in entries.items()
    ):
        prefix_length = _common_prefix_length(previous_word, word)
        freeze_to_depth(prefix_length + 1)
        for state, next_state in zip(path, path[1:], strict=False):
            arc = state.arcs[-1]
            if arc[1]:
                output_prefix_length = _common_prefix_length(arc[1], ids)
                next_state.put_out_first(arc[1][output_prefix_length:])
                arc[1], ids = arc[1][:output_prefix_length], ids[output_prefix_length:]
        for byte in word[prefix_length:]:
            path[-1].arcs.append([byte, ids])
            path.append(_UncompiledState())
            ids = ()
        path[-1].final, previous_word = ids, word
    freeze_to_depth(0)
    return _serialize(states)


class Lexicon:
    """A compiled lexicon backed by a memory-mapped file."""

    def __init__(self, path: str) -> None:
        content = np.asarray(np.memmap(path, _INTEGER, mode="r"))
        sections = np.split(
            content[_NUM_SECTIONS:], content[: _NUM_SECTIONS - 1].cumsum()
        )
        self._arcs, self._targets, self._arc_outputs, self._final_outputs = sections[:4]
        self._outputs = to_list_array(sections[4], sections[5])

    @property
    def state_count(self) -> int:
        """The number of states. The last one is the start state."""
        return len(self._final_outputs)

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found and their token ids. All words advance one byte per step."""
        data, offsets = utf8_bytes(words)
        # Reserve one output slot per arc of each word, plus one for its final state.
        slot_offsets = offsets + np.arange(len(offsets))
        outputs = np.zeros(slot_offsets[-1], _INTEGER)
        is_found = np.zeros(len(words), bool)
        active = np.arange(len(words))
        lengths = np.diff(offsets)
        states = np.full(len(words), self.state_count - 1, _INTEGER)
        depth = 0
        while len(active):
            at_end = lengths[active] == depth
            final_outputs = self._final_outputs[states[at_end]]
            is_found[active[at_end]] = final_outputs != _NOT_FINAL
            outputs[slot_offsets[active[at_end]] + depth] = np.maximum(final_outputs, 0)

            active, states = active[~at_end], states[~at_end]
            arc_keys = states << 8 | data[offsets[active] + depth]
            arcs = self._arcs.searchsorted(arc_keys)
            has_arc = self._arcs[arcs] == arc_keys
            active, arcs = active[has_arc], arcs[has_arc]
            outputs[slot_offsets[active] + depth] = self._arc_outputs[arcs]
            states, depth = self._targets[arcs], depth + 1
        filled_slots = np.flatnonzero(outputs)
        return is_found, concat_selected_lists(
            self._outputs,
            outputs[filled_slots],
            filled_slots.searchsorted(slot_offsets),
        )


@dataclass
class _UncompiledState:
    """A state on the last added word's path. Arcs are ``[byte, output]``; the target is added later."""

    arcs: list[list] = field(default_factory=list)
    final: TokenIds | None = None

    def put_out_first(self, ids: TokenIds) -> None:
        for arc in self.arcs:
            arc[1] = ids + arc[1]
        if self.final is not None:
            self.final = ids + self.final


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    length = 0
    for a, b in zip(left, right, strict=False):
        if a != b:
            break
        length += 1
    return length


def _serialize(states: Iterable[tuple]) -> bytes:
    """Serialize a header of section lengths, then the sections. Arcs are sorted by state and byte."""
    outputs: dict[TokenIds, int] = {(): 0}
    arcs = []
    targets = []
    arc_outputs = []
    final_outputs = []
    for state_id, (final, *outgoing_arcs) in enumerate(states):
        output = (
            _NOT_FINAL if final is None else outputs.setdefault(final, len(outputs))
        )
        final_outputs.append(output)
        for byte, ids, target in outgoing_arcs:
            arcs.append(state_id << 8 | byte)
            targets.append(target)
            arc_outputs.append(outputs.setdefault(ids, len(outputs)))
    sections = [
        [*arcs, _MAX_SENTINEL],
        targets,
        arc_outputs,
        final_outputs,
        list(chain.from_iterable(outputs)),
        lengths_to_offsets([len(ids) for ids in outputs]).tolist(),
    ]
    return np.array(
        [*map(len, sections), *chain.from_iterable(sections)], _INTEGER
    ).tobytes()
