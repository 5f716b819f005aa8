"""Weighted finite-state transducers over code points, vectorized across a batch of inputs.

Each input is a linear chain with one state per position. Composing it with the closure of a ``Lexicon``
produces a lattice with one arc per occurrence of an entry. ``shortest_paths`` searches that lattice in the
tropical semiring, where weights are summed along a path and the minimum total is selected.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.llm.texts import (
    is_run_start,
    group_by_label,
    concat_ranges,
    start_offsets,
    flatten_text_bytes,
)

NO_LABEL = -1

_CODE_POINT_BITS = 21


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the code point count of each text."""
    code_points = np.frombuffer(
        flatten_text_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, pc.utf8_length(texts).to_numpy().astype(np.int64)


class Lexicon:
    """A trie-based deterministic transducer that maps each entry to its label."""

    def __init__(self, labels: Mapping[str, int]) -> None:
        transitions, outputs = {}, {}
        for entry, label in labels.items():
            state = 0
            for character in entry:
                state = transitions.setdefault(
                    state << _CODE_POINT_BITS | ord(character), len(transitions) + 1
                )
            outputs[state] = label
        # The transition at index i leads to state i + 1.
        self._transitions = pd.Index(list(transitions), dtype=np.int64)
        self._outputs = np.full(len(transitions) + 1, NO_LABEL, np.int32)
        self._outputs[list(outputs)] = list(outputs.values())

    def compose(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each arc length from 1 with its candidate start positions and their labels (``NO_LABEL`` if unmatched)."""
        input_ends = np.repeat(np.cumsum(lengths), lengths)
        starts = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        length = 0
        while len(starts):
            states = (
                self._transitions.get_indexer(
                    states << _CODE_POINT_BITS | code_points[starts + length]
                )
                + 1
            )
            length += 1
            yield length, starts, self._outputs[states]
            is_active = (states > 0) & (starts + length < input_ends[starts])
            starts = starts[is_active]
            states = states[is_active]

    def longest_matches(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and labels of the non-overlapping leftmost-longest matches."""
        ends = np.zeros(len(code_points), np.int64)
        match_labels = np.zeros(len(code_points), np.int32)
        for length, starts, labels in self.compose(code_points, lengths):
            is_match = labels != NO_LABEL
            ends[starts[is_match]], match_labels[starts[is_match]] = (
                starts[is_match] + length,
                labels[is_match],
            )
        previous_end = 0
        for start in np.flatnonzero(ends):
            if start < previous_end:
                ends[start] = 0
            else:
                previous_end = ends[start]
        starts = np.flatnonzero(ends)
        return starts, ends[starts], match_labels[starts]


def shortest_paths(
    lexicon: Lexicon,
    code_points: np.ndarray,
    lengths: np.ndarray,
    fallback_label: int,
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last character position and label of each arc on each input's shortest path, in order.

    A character that is not in the lexicon gets an arc labelled ``fallback_label``. ``weight_fn(previous, label)``
    returns an arc's weight given the last label on the shortest path to its source. The result is exact if
    weights ignore the previous label, or if only one path to each position has finite weight. Ties are broken
    in favour of the longer final arc.
    """
    if not len(code_points):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    lattice = []
    for length, starts, labels in lexicon.compose(code_points, lengths):
        labels = (
            np.where(labels == NO_LABEL, fallback_label, labels)
            if length == 1
            else labels
        )
        is_match = labels != NO_LABEL
        lattice.append(
            (
                starts[is_match] + length - 1,
                np.full(is_match.sum(), length, np.int32),
                labels[is_match],
            )
        )
    targets, spans, labels = map(np.concatenate, zip(*reversed(lattice), strict=True))

    depths = concat_ranges(np.ones_like(lengths), lengths)
    # The extra trailing element is a sentinel for the start state of every input.
    distance = np.append(np.full(len(code_points), np.inf), 0)
    best_label = np.full(len(code_points) + 1, NO_LABEL, np.int32)
    best_span = np.zeros(len(code_points), np.int32)
    order, step_depths, counts = group_by_label(depths[targets])
    for depth, arcs in zip(
        step_depths, np.split(order, start_offsets(counts)[1:]), strict=True
    ):
        target = targets[arcs]
        span = spans[arcs]
        label = labels[arcs]
        source = np.where(span == depth, -1, target - span)
        candidate_distance = distance[source] + weight_fn(best_label[source], label)
        np.minimum.at(distance, target, candidate_distance)
        best = np.flatnonzero(candidate_distance == distance[target])
        best = best[np.argsort(target[best], kind="stable")]
        best = best[is_run_start(target[best])]
        best_label[target[best]], best_span[target[best]] = label[best], span[best]

    on_path = np.zeros(len(code_points), bool)
    target = np.cumsum(lengths)[lengths > 0] - 1
    while len(target):
        on_path[target] = True
        target = (target - best_span[target])[best_span[target] < depths[target]]
    return np.flatnonzero(on_path), best_label[:-1][on_path]
