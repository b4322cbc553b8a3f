"""Vectorised work on texts inside tasks, in chunks of bounded size."""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.expressions import or_empty

CHUNK_BYTES = 2 * 2**20
ASCII_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
# 2 to the 64 over the golden ratio, an odd number that spreads every input bit over the high bits of a product.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CACHE_MAX_BYTES = 56 * 2**20
_CACHE_SLOTS = 2**22
_CACHE_BATCH_BYTES = 64 * 2**10

ChunkTransform = Callable[[pa.Array], pa.Array]


def map_texts(
    text: Column | str, result_type: str, start_worker: Callable[[], ChunkTransform]
) -> Column:
    """One value per text, from the function that `start_worker` sets up once in each Python worker.

    That function gets whole texts, about `CHUNK_BYTES` at a time, as valid UTF-8 and with nulls made empty.
    """
    # A worker keeps its copy of a broadcast from task to task, and lets go of it when it turns to other work.
    started = SparkSession.active().sparkContext.broadcast([])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if not started.value:
                started.value.append(start_worker())
            for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
                yield started.value[0](texts[chunk].cast(pa.string()))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(run, result_type)(F.make_valid_utf8(or_empty(text)))


def slice_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Consecutive runs of items that exceed `budget` by less than their last item."""
    blocks = offsets_of(sizes)[:-1] // budget
    cuts = np.flatnonzero(np.diff(blocks, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*cuts, len(sizes)])]


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive items starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def array_to_buffers(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of a string or binary array without nulls, end to end, and the offsets of its values in them."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def array_from_buffers(data: bytes, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The inverse of `bytes_of`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


@dataclass(frozen=True)
class EncodedWords:
    """The words of some texts: those of text `i` are `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, table: bytes | None = None) -> EncodedWords:
        """Split at ASCII white space, after mapping every byte through `table`."""
        data, offsets = array_to_buffers(texts)
        return cls.from_lists(
            pc.ascii_split_whitespace(
                array_from_buffers(data.translate(table), offsets, pa.string())
            )
        )

    @classmethod
    def from_lists(cls, lists: pa.Array) -> EncodedWords:
        """From one list of strings per text; empty strings are left out."""
        encoded = lists.values.dictionary_encode()
        filled = pc.binary_length(lists.values).to_numpy() > 0
        bounds = offsets_of(filled)[lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[filled], bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """The XXH64 of each word of the vocabulary."""
        return np.fromiter(
            map(xxhash.xxh64_intdigest, _to_bytes_list(self.vocabulary)),
            np.uint64,
            len(self.vocabulary),
        )


class WordCache:
    """Remembers a costly function from words to bytes. It starts afresh when it has grown to `_MEMO_BYTES`.

    Words and results lie end to end in two buffers, which takes a third of the memory of a dict. A word's hash
    names one slot, so a word whose slot another has taken is simply computed each time.
    """

    def __init__(self, compute: Callable[[list[bytes]], pa.Array]) -> None:
        self._compute = compute
        self._forget()

    def __call__(self, words: EncodedWords) -> pa.Array:
        """The result for each word of the vocabulary."""
        if self._words.nbytes + self._results.nbytes > _CACHE_MAX_BYTES:
            self._forget()
        asked = words.vocabulary.view(pa.binary())
        slots = words.hashes() % _CACHE_SLOTS
        entries = self._entry_at[slots]
        new = np.flatnonzero(
            pc.not_equal(self._words.take(entries), asked).to_numpy(
                zero_copy_only=False
            )
        )
        parts = slice_by_size(
            pc.binary_length(asked).to_numpy()[new], _CACHE_BATCH_BYTES
        )
        computed = (
            self._compute(_to_bytes_list(asked.take(new[part]))) for part in parts
        )
        places = np.arange(len(asked))
        places[new] = len(asked) + np.arange(len(new))
        results = pa.concat_arrays([self._results.take(entries), *computed]).take(
            places
        )
        vacant = np.flatnonzero(entries == 0)
        self._entry_at[slots[vacant]] = len(self._words) + np.arange(len(vacant))
        self._words.extend(asked.take(vacant))
        self._results.extend(results.take(vacant))
        return results

    def _forget(self) -> None:
        self._entry_at = np.zeros(_CACHE_SLOTS, np.int32)
        self._words, self._results = _GrowableBinaryArray(), _GrowableBinaryArray()


class _GrowableBinaryArray:
    """A binary array that grows in place. Its first value is a space, which equals no word."""

    def __init__(self) -> None:
        self._data = bytearray(b" ")
        self._offsets = array("i", [0, 1])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = array_to_buffers(values)
        self._offsets.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


def _to_bytes_list(words: pa.Array) -> list[bytes]:
    return words.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
