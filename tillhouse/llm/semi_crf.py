"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments of bounded length.

A segmentation labels whole segments as entities and all other tokens as outside (O). Its score is the sum of each
entity's feature weights for its type, plus a transition weight for each pair of adjacent entities.
Outside tokens, and transitions to and from them, have a fixed score of zero.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """`features` has a row per feature and `transitions` a row per preceding type; both have a column per type."""

    features: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score each candidate for each entity type, given one row of feature indices per candidate."""
        return sum(self.features.take(column, axis=0) for column in features.T)


class Candidates(NamedTuple):
    """Candidate segments for a batch of sentences. `first` and `end` are token offsets within the sentence."""

    sentence: np.ndarray
    first: np.ndarray
    end: np.ndarray


def viterbi_decode(
    weights: Weights, batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
) -> list[tuple[int, int, int]]:
    """Return (first token, end, type) for each entity on the Viterbi path, given (first, end, features) batches.

    Segments that would lower the score even with the best transitions on both sides cannot be on an optimal path,
    so they are pruned before the dynamic programming pass.
    """
    max_transition_gain = 2 * max(float(weights.transitions.max()), 0.0)
    segments = []
    for first, end, features in batches:
        scores = weights.scores(features)
        rows, kinds = np.nonzero(scores + max_transition_gain > 0)
        segments += zip(
            end[rows].tolist(),
            first[rows].tolist(),
            kinds.tolist(),
            scores[rows, kinds].tolist(),
        )
    segments.sort()
    transitions = weights.transitions.tolist()
    path_scores = []
    backpointers = []
    indices_by_end = defaultdict(list)
    prefix_best = [(0.0, -1)]
    segment_ends = np.array([segment[0] for segment in segments])
    for index, (end, first, kind, score) in enumerate(segments):
        adjacent = (
            (path_scores[prev] + transitions[segments[prev][2]][kind], prev)
            for prev in indices_by_end[first]
        )
        prev_score, prev_index = max(
            [prefix_best[np.searchsorted(segment_ends, first)], *adjacent]
        )
        path_scores.append(prev_score + score)
        backpointers.append(prev_index)
        indices_by_end[end].append(index)
        prefix_best.append(max(prefix_best[-1], (path_scores[-1], index)))
    path, index = [], prefix_best[-1][1]
    while index >= 0:
        end, first, kind, _ = segments[index]
        path.append((first, end, kind))
        index = backpointers[index]
    return path[::-1]


def compute_marginals(
    candidates: Candidates, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each (candidate, type) pair and the expected count of each transition.

    Runs forward-backward in log space, vectorized across sentences. The last state represents outside tokens.
    """
    sentence, first, end = candidates
    padded_transitions = np.pad(transitions, (0, 1))
    shape = (end.max() + 1, sentence.max() + 1, len(padded_transitions))
    alpha_end, alpha_start, beta_end, beta_start = (
        np.full(shape, -np.inf) for _ in range(4)
    )
    alpha_end[0, :, -1] = 0.0
    for pos in range(len(alpha_end)):
        if pos:
            active = np.flatnonzero(end == pos)
            alpha_end[pos, :, -1] = alpha_start[pos - 1, :, -1]
            incoming_scores = (
                alpha_start[first[active], sentence[active], :-1] + scores[active]
            )
            np.logaddexp.at(alpha_end[pos, :, :-1], sentence[active], incoming_scores)
        alpha_start[pos] = _log_dot(alpha_end[pos], padded_transitions)
    beta_end[-1] = -np.logaddexp.reduce(alpha_end[-1], axis=1, keepdims=True)
    for pos in reversed(range(len(alpha_end) - 1)):
        active = np.flatnonzero(first == pos)
        beta_start[pos, :, -1] = beta_end[pos + 1, :, -1]
        np.logaddexp.at(
            beta_start[pos, :, :-1],
            sentence[active],
            beta_end[end[active], sentence[active], :-1] + scores[active],
        )
        beta_end[pos] = _log_dot(beta_start[pos], padded_transitions.T)
    segment_probs = np.exp(
        alpha_start[first, sentence, :-1] + scores + beta_end[end, sentence, :-1]
    )
    return segment_probs, np.exp(
        alpha_end[..., :-1, None] + transitions + beta_start[..., None, :-1]
    ).sum(axis=(0, 1))


def _log_dot(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    row_max = rows.max(axis=1, keepdims=True)
    return row_max + np.log(np.exp(rows - row_max) @ np.exp(matrix))
