"""Byte-pair encoding expressed as a finite-state acceptor over adjacent pieces.

The scores of a BPE model are merge priorities, not costs, so the path with the best total score need not
be the encoding. However, a sequence of pieces is the encoding of its text if and only if every piece and
every adjacent pair is the encoding of its own text (Berglund, Martens and van der Merwe, 2024). With
weight 0 for such pairs and infinity for all others, the only finite-weight lattice path is the encoding.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from txnrisk.llm.transducer import NO_LABEL


class MergeOrder:
    """Determines which pieces may be adjacent in a BPE encoding. Transitions are computed on demand.

    Stores the merge steps that build each piece from characters: the labels of the first and last symbol,
    and the score of the next merge. A piece is ``reachable`` if its merges reduce it to a single symbol.
    """

    def __init__(self, labels: Mapping[str, int], scores: np.ndarray) -> None:
        score_by_piece = dict(
            zip(labels, scores[list(labels.values())].tolist(), strict=True)
        )
        self._first_steps = np.zeros(len(scores), np.int64)
        self.reachable = np.zeros(len(scores), bool)
        steps = [(NO_LABEL, NO_LABEL, -np.inf)]
        for piece, label in labels.items():
            self._first_steps[label], symbols = len(steps), list(piece)
            while True:
                merge_scores = [
                    score_by_piece.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(merge_scores, default=-np.inf)
                steps.append((labels[symbols[0]], labels[symbols[-1]], best_score))
                if best_score == -np.inf:
                    break
                index = merge_scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self.reachable[label] = len(symbols) == 1
        self._firsts, self._lasts, self._next_scores = map(
            np.array, zip(*steps, strict=True)
        )
        splits = (
            (piece[:split_at], piece[split_at:])
            for piece in labels
            for split_at in range(1, len(piece))
        )
        score_by_pair = {
            _encode_pair(labels[left], labels[right]): score_by_piece[left + right]
            for left, right in splits
            if left in labels and right in labels
        }
        self._joins = pd.Index(list(score_by_pair), dtype=np.int64)
        self._join_scores = np.array([*score_by_pair.values(), -np.inf])

    def weigh(self, previous: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Return weight 0 where a piece starts an input or may follow the previous piece, and infinity elsewhere."""
        weights = np.zeros(len(label))
        has_previous = previous != NO_LABEL
        codes, pairs = pd.factorize(
            _encode_pair(previous[has_previous].astype(np.int64), label[has_previous])
        )
        weights[has_previous] = np.where(
            self._stay_apart(pairs >> 32, pairs & 0xFFFFFFFF), 0, np.inf
        )[codes]
        return weights

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no merge crosses each pair's boundary by replaying merges in score order, leftmost on ties."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_steps[left]
        right = self._first_steps[right]
        while len(pending):
            boundary_scores = self._join_scores[
                self._joins.get_indexer(
                    _encode_pair(self._lasts[left], self._firsts[right])
                )
            ]
            left_scores = self._next_scores[left]
            right_scores = self._next_scores[right]
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            advance_left = left_scores >= right_scores
            pending = pending[is_active]
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
        return is_valid


def _encode_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << 32 | right
