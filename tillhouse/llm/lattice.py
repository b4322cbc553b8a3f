"""Forward-backward computation over the lattice of all segmentations of words into subword pieces."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillhouse.llm.words import offsets_of

# Longer runs without whitespace are split into units of this many bytes. Every byte is still scored.
_UNIT_BYTES = 1024
_END = 256


def read_pieces(rank_file: Path | str) -> list[bytes]:
    """Read the pieces of a tiktoken vocabulary, adding all single bytes so that any text can be segmented."""
    pieces = (
        base64.b64decode(line.split()[0])
        for line in Path(rank_file).read_bytes().splitlines()
    )
    return sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})


class PieceTrie(NamedTuple):
    """A trie with vectorised traversal. Each state is a prefix of a piece, and -1 is the root (empty prefix)."""

    moves: pd.Index
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        states = {
            prefix: state for state, prefix in enumerate([b"", *prefixes], start=-1)
        }
        piece_at = np.full(len(prefixes), -1, np.int32)
        piece_at[[states[piece] for piece in pieces]] = np.arange(len(pieces))
        return cls(
            pd.Index(
                [states[prefix[:-1]] * (_END + 1) + prefix[-1] for prefix in prefixes]
            ),
            piece_at,
        )

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next states, with negative values where there is no transition for the symbol."""
        return self.moves.get_indexer(states * (_END + 1) + symbols)


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece.

    Each word gets a leading space, which is how vocabularies mark the start of a word. No piece spans two words, so
    the sum over a text's segmentations is the product of the per-word sums.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]) -> None:
        symbols = np.frombuffer(b" " + b" ".join(words), np.uint8).astype(np.int16)
        word_offsets = offsets_of(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(word_offsets))
        starts = np.flatnonzero(
            (np.arange(len(symbols)) - word_offsets[byte_to_word]) % _UNIT_BYTES == 0
        )
        ends = np.append(starts[1:], len(symbols))
        symbols = np.insert(symbols, ends, _END)
        self._word_of_unit = byte_to_word[starts]
        self._firsts = starts + np.arange(len(starts))
        self._lasts = ends + np.arange(len(starts))
        self._nodes = len(symbols)
        self._edges: list[tuple[np.ndarray, int, np.ndarray]] = []
        sources = self._firsts
        while len(sources):
            self._add_edges(trie, symbols, sources)
            sources = sources[symbols[sources + 1] != _END] + 1

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood over all segmentations, for each column of `log_probs`."""
        first_units = np.flatnonzero(np.diff(self._word_of_unit, prepend=-1))
        return np.add.reduceat(self._forward(log_probs)[self._lasts], first_units)

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each piece's expected count under one distribution, given the word frequencies in `weights`."""
        forward = self._forward(log_probs)
        backward = np.full(self._nodes, -np.inf)
        backward[self._lasts] = (
            np.log(weights[self._word_of_unit]) - forward[self._lasts]
        )
        counts = np.zeros(len(log_probs))
        for sources, length, pieces in reversed(self._edges):
            outgoing = log_probs[pieces] + backward[sources + length]
            backward[sources] = np.logaddexp(backward[sources], outgoing)
            np.add.at(counts, pieces, np.exp(forward[sources] + outgoing))
        return counts

    def _add_edges(
        self, trie: PieceTrie, symbols: np.ndarray, sources: np.ndarray
    ) -> None:
        states, length = np.full(len(sources), -1), 0
        while len(sources):
            states = trie.step(states, symbols[sources + length])
            sources = sources[states >= 0]
            states = states[states >= 0]
            length = length + 1
            pieces = trie.piece_at[states]
            if (is_terminal := pieces >= 0).any():
                self._edges.append((sources[is_terminal], length, pieces[is_terminal]))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full((self._nodes, *log_probs.shape[1:]), -np.inf, log_probs.dtype)
        forward[self._firsts] = 0.0
        for sources, length, pieces in self._edges:
            incoming = forward.take(sources, axis=0) + log_probs.take(pieces, axis=0)
            current = forward.take(sources + length, axis=0)
            # Equivalent to np.logaddexp, but built from ufuncs that have vectorised loops.
            forward[sources + length] = np.maximum(current, incoming) + np.log(
                1 + np.exp(-np.abs(current - incoming))
            )
        return forward
