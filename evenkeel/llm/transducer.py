"""A minimal acyclic transducer from words to id sequences (Mihov and Maurel, 2000) that can be memory-mapped.

Words with a common prefix share their first arcs. Each id is emitted on the earliest arc that determines it, so words
with a common suffix and the same remaining output also share their last states.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby, takewhile
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from evenkeel.llm.arrays import (
    to_list_array,
    unpack_binary_array,
    lengths_to_offsets,
    ranges,
    segment_sums,
)

# Terminator appended to every word so that all words share one final state. This byte never occurs in UTF-8.
END = 0xFF
MASKS_PER_STATE = 4


class Transducer(NamedTuple):
    """An array-backed transducer. The start state has the highest index, and arcs are ordered by state and byte.

    For each state and block of 64 byte values, ``masks`` holds a bitmask of the bytes that have an arc, and
    ``first_arcs`` the index of the first such arc. For each arc, ``targets`` holds the next state and
    ``output_offsets`` an offset into ``outputs``.
    """

    masks: np.ndarray
    first_arcs: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, ids_by_word: Mapping[str, Sequence[int]]) -> Self:
        states: dict[tuple, int] = {(): 0}

        def build_state(
            entries: list[tuple[bytes, tuple]], depth: int
        ) -> tuple[int, tuple]:
            """Return the state after the entries' shared ``depth``-byte prefix, and the common prefix of their ids."""
            if depth == len(entries[0][0]):
                return 0, entries[0][1]
            arcs = [
                (byte, *build_state(list(group), depth + 1))
                for byte, group in groupby(entries, lambda e: e[0][depth])
            ]
            output_prefix = _common_prefix([ids for _, _, ids in arcs]) if depth else ()
            arcs = tuple(
                (byte, target, ids[len(output_prefix) :]) for byte, target, ids in arcs
            )
            return states.setdefault(arcs, len(states)), output_prefix

        if ids_by_word:
            build_state(
                sorted(
                    (word.encode() + bytes([END]), tuple(ids))
                    for word, ids in ids_by_word.items()
                ),
                0,
            )
        arcs = list(chain.from_iterable(states))
        keys = np.array(
            [
                state << 8 | byte
                for state_arcs, state in states.items()
                for byte, _, _ in state_arcs
            ],
            np.uint64,
        )
        masks = np.zeros(MASKS_PER_STATE * len(states), np.uint64)
        np.bitwise_or.at(masks, keys >> 6, 1 << (keys & 63))
        return cls(
            masks,
            lengths_to_offsets(np.bitwise_count(masks)).astype(np.int32),
            np.array([target for _, target, _ in arcs], np.int32),
            lengths_to_offsets([len(ids) for _, _, ids in arcs]).astype(np.int32),
            np.fromiter(chain.from_iterable(ids for _, _, ids in arcs), np.int32),
        )

    @classmethod
    def mapped(cls, path: str) -> Self:
        """Memory-map the file at ``path``. All processes on a machine share its pages, with no deserialization."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls(*(values.flatten().to_numpy() for values in batch.columns))

    def to_bytes(self) -> bytes:
        """Serialize to a single-row Arrow IPC file with one list column per array."""
        batch = pa.record_batch(
            [to_list_array(values, [len(values)]) for values in self],
            names=self._fields,
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    @property
    def n_states(self) -> int:
        return len(self.masks) // MASKS_PER_STATE

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known ``words`` and their ids. Vectorized across words, one byte per step."""
        data, offsets = unpack_binary_array(words)
        data = np.insert(data, offsets[1:], END)
        offsets = offsets + np.arange(len(offsets))
        taken_arcs = np.full(len(data), -1, np.int32)
        positions = offsets[:-1]
        ends = offsets[1:]
        states = np.full(len(words), self.n_states - 1)
        while len(positions):
            mask_indices = MASKS_PER_STATE * states + (data[positions] >> 6)
            bits = np.uint64(1) << (data[positions] & 63)
            masks = self.masks[mask_indices]
            has_arc = masks & bits != 0
            arcs = (
                self.first_arcs[mask_indices] + np.bitwise_count(masks & (bits - 1))
            )[has_arc]
            positions = positions[has_arc]
            ends = ends[has_arc]
            taken_arcs[positions] = arcs
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            states = self.targets[arcs[has_next]]

        is_known = taken_arcs[offsets[1:] - 1] >= 0
        n_arcs = np.diff(offsets)
        arcs = taken_arcs[np.repeat(is_known, n_arcs)]
        starts = self.output_offsets[arcs]
        n_ids = self.output_offsets[arcs + 1] - starts
        return is_known, to_list_array(
            self.outputs[ranges(starts, n_ids)], segment_sums(n_ids, n_arcs[is_known])
        )


def _common_prefix(sequences: list[tuple]) -> tuple:
    least, greatest = min(sequences), max(sequences)
    if least == greatest:
        return least
    return tuple(
        pair[0]
        for pair in takewhile(lambda pair: pair[0] == pair[1], zip(least, greatest))
    )
