"""Tokenization, candidate generation and span-level features for the semi-Markov PII tagger."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from tillhouse.llm.pii_patterns import Span
from tillhouse.llm.words import HASH_MULTIPLIER, offsets_of

MAX_TOKENS = 15
FEATURE_BITS = 17

# Cue words that precede or appear within an entity, grouped by category.
CUES = {
    "title": "mr mrs ms dr prof herr frau mme mlle sra señor señora dear name",
    "secret": "password passwd pwd passphrase token secret bearer apikey api_key access_key passwort contraseña",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "birth": "born birth dob birthday geboren née nacimiento",
    "street": "street st road rd avenue ave lane drive boulevard court rue calle straße",
    "month": "january february march april may june july august september october november december",
    "at": "at @",
    "dot": "dot",
}
_CUE_MASK_BY_WORD = {
    word: 1 << bit for bit, words in enumerate(CUES.values()) for word in words.split()
}
_TRIGGER_WORDS = [*CUES["title"].split(), *CUES["secret"].split()]
_CONTEXT_TOKENS = 4
_START_BATCH_SIZE = 2048

# A candidate contains a digit, "@" or "dot", or closely follows a trigger word. Non-matching lines have no candidates.
CANDIDATE_PATTERN = rf"(?i)[0-9@]|\b(?:dot|{'|'.join(_TRIGGER_WORDS)})\b"

_TOKEN_PATTERN = re.compile(r"\w+|\n|\S")


class Segments:
    """A tokenized text and its candidate entity segments, each up to `MAX_TOKENS` tokens within a single line.

    Tokens in `excluded_spans` are already labelled and never appear in a candidate.
    """

    def __init__(self, text: str, excluded_spans: Iterable[Span] = ()) -> None:
        padded = "\n" * _CONTEXT_TOKENS + text + "\n" * _CONTEXT_TOKENS
        offsets = np.fromiter(
            chain.from_iterable(
                match.span() for match in _TOKEN_PATTERN.finditer(padded)
            ),
            np.int64,
        )
        self.starts, self.ends = offsets.reshape(-1, 2).T - _CONTEXT_TOKENS
        vocab: dict[str, int] = {}
        token_ids = np.array(
            [
                vocab.setdefault(token, len(vocab))
                for token in _TOKEN_PATTERN.findall(padded)
            ]
        )
        token_features = np.array(
            [_extract_token_features(token) for token in vocab], np.uint32
        ).T.take(token_ids, axis=1)
        (
            self._word,
            self._shape,
            self._outline,
            digit_counts,
            letter_counts,
            self._cue,
            *flags,
        ) = token_features
        self.breaks, self._opens, self._closes, anchor_mask, trigger_mask = (
            flag > 0 for flag in flags
        )
        self._spaced = (
            np.append(True, self.starts[1:] > self.ends[:-1])
            | self.breaks
            | np.roll(self.breaks, 1)
        )
        for _ in range(_CONTEXT_TOKENS):
            trigger_mask = np.roll(trigger_mask, 1) & ~self.breaks
            anchor_mask |= trigger_mask
        excluded_mask = self.breaks.copy()
        for span in excluded_spans:
            excluded_mask[slice(*self.tokens_of(span))] = True
        self._anchors, self._barred, self._digits, self._letters, self._spaces = map(
            offsets_of,
            (anchor_mask, excluded_mask, digit_counts, letter_counts, self._spaced),
        )

    def tokens_of(self, span: Span) -> tuple[int, int]:
        """Return the half-open index range of the tokens that overlap `span`."""
        return int(np.searchsorted(self.ends, span.start, "right")), int(
            np.searchsorted(self.starts, span.end)
        )

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidates as (first token indices, exclusive end indices, hashed features)."""
        start_indices = np.flatnonzero(self._opens)
        max_ends = np.minimum(start_indices + MAX_TOKENS, len(self.starts))
        start_indices = start_indices[
            self._anchors[max_ends] > self._anchors[start_indices]
        ]
        for batch in np.split(
            start_indices,
            range(_START_BATCH_SIZE, len(start_indices), _START_BATCH_SIZE),
        ):
            first, end, *summaries = (
                np.concatenate(arrays) for arrays in zip(*self._grow(batch))
            )
            yield first, end, self._features(first, end, *summaries)

    def _grow(self, first: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Extend the segments starting at `first` one token at a time, hashing their shapes incrementally."""
        shapes = coarse_shapes = cues = np.zeros(len(first), np.uint64)
        for length in range(1, MAX_TOKENS + 1):
            can_extend = self._barred[first + length] == self._barred[first]
            first = first[can_extend]
            shapes = shapes[can_extend]
            coarse_shapes = coarse_shapes[can_extend]
            cues = cues[can_extend]
            last = first + length - 1
            space_before = self._spaced[last] & (length > 1)
            shapes = _combine_hashes(shapes, self._shape[last], space_before)
            coarse_shapes = _combine_hashes(
                coarse_shapes, self._outline[last], space_before
            )
            cues = cues | self._cue[last]
            is_valid = self._closes[last] & (
                self._anchors[last + 1] > self._anchors[first]
            )
            yield first[is_valid], last[is_valid] + 1, shapes[is_valid], coarse_shapes[
                is_valid
            ], cues[is_valid]

    def _features(
        self,
        first: np.ndarray,
        end: np.ndarray,
        shapes: np.ndarray,
        coarse_shapes: np.ndarray,
        cues: np.ndarray,
    ) -> np.ndarray:
        last = end - 1
        digit_counts = np.minimum(self._digits[end] - self._digits[first], 24)
        log_letter_counts = np.log2(
            1 + self._letters[end] - self._letters[first]
        ).astype(np.int64)
        space_counts = self._spaces[end] - self._spaces[first + 1]
        context_cues = np.zeros(len(first), np.uint32)
        same_line = np.ones(len(first), bool)
        for distance in range(1, _CONTEXT_TOKENS + 1):
            same_line &= ~self.breaks[first - distance]
            context_cues |= self._cue[first - distance] * same_line
        # Two consecutive tokens attached without whitespace indicate that the segment is part of a longer value.
        left_context = _combine_hashes(
            self._outline[first - 1],
            self._spaced[first],
            self._spaced[first] | self._spaced[first - 1],
        )
        right_context = _combine_hashes(
            self._outline[end],
            self._spaced[end],
            self._spaced[end] | self._spaced[end + 1],
        )
        templates = [
            (np.zeros_like(first),),
            (shapes,),
            (coarse_shapes,),
            (shapes, context_cues),
            (coarse_shapes, context_cues),
            (coarse_shapes, context_cues, left_context),
            (coarse_shapes, cues),
            (digit_counts, log_letter_counts, space_counts),
            (end - first, cues),
            (context_cues, space_counts),
            (context_cues, left_context, self._word[first - 1], space_counts),
            (context_cues, self._shape[first], space_counts),
            (self._shape[first], self._cue[first], cues),
            (self._shape[last], self._cue[last], cues),
            (self._word[first - 1],),
            (self._word[last],),
            (left_context,),
            (right_context,),
        ]
        hashes = [
            _combine_hashes(np.full(len(first), template_id), *parts)
            for template_id, parts in enumerate(templates, 1)
        ]
        return (np.column_stack(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(
            np.int32
        )


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's word, fine shape and coarse shape hashes, digit and letter counts, cue mask and role flags."""
    word = token.lower()
    is_word = token[0].isalnum() or len(token) > 1
    num_digits = sum(map(token.count, "0123456789"))
    num_letters = sum(map(str.isalpha, token))
    case = (
        "X"
        if token.isupper()
        else "Xx" if token.istitle() else "x" if token.islower() else "xX"
    )
    if not is_word:
        shape = coarse_shape = token
    elif num_digits == len(token):
        coarse_shape, shape = (
            "9",
            f"{'0' if token[0] == '0' and num_digits > 2 else '9'}*{min(num_digits, 20)}",
        )
    elif num_digits:
        is_hex = not word.strip("0123456789abcdef")
        coarse_shape, shape = (
            "x9",
            f"{'hex' if is_hex and not token.isupper() else case}9*{len(token).bit_length()}",
        )
    else:
        coarse_shape, shape = case, f"{case}*{(len(token) > 1) + (len(token) > 19)}"
    hashes = (zlib.crc32(feature.encode()) for feature in (word, shape, coarse_shape))
    flags = (
        token == "\n",
        is_word or token == "(",
        is_word,
        num_digits > 0 or word in ("@", "dot"),
        word in _TRIGGER_WORDS,
    )
    return (*hashes, num_digits, num_letters, _CUE_MASK_BY_WORD.get(word, 0), *flags)


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    combined = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        combined = (
            combined >> 29 ^ combined ^ part.astype(np.uint64)
        ) * HASH_MULTIPLIER + 1
    return combined
