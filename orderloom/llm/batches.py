"""Represent the texts and words of Arrow batches as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from orderloom.llm.arrays import (
    HASH_MULTIPLIERS,
    sizes_to_offsets,
    find_equal_runs,
    splitmix64,
)

SLICE_BYTES = 4 << 20
ROW_BYTES = 256
LOAD_BYTES = 8
LONG_WORD_BYTES = 64


class TokenizedWords(NamedTuple):
    """The words in a batch of texts, where a word is a run of bytes other than ASCII whitespace."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> TokenizedWords:
        """Tokenize non-null texts, optionally lowercasing ASCII letters."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b" " * LOAD_BYTES
        )
        data, sizes = flatten_bytes(
            pc.ascii_lower(padded.view(pa.string())) if lower else padded
        )
        in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
        starts, ends = (
            np.diff(in_word, prepend=False).nonzero()[0].reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            starts,
            ends - starts,
            np.diff(starts.searchsorted(sizes_to_offsets(sizes))),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, vectorized over 8-byte chunks except for long words."""
        chunks = np.ndarray(
            max(len(self.data) - LOAD_BYTES + 1, 0), "<u8", self.data, strides=1
        )
        hashes = self.sizes.astype(np.uint64) * HASH_MULTIPLIERS[0]
        for word_idx in (self.sizes > LONG_WORD_BYTES).nonzero()[0]:
            start = self.starts[word_idx]
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.sizes[word_idx]]
            )
        pending = (self.sizes <= LONG_WORD_BYTES).nonzero()[0]
        for offset in range(0, LONG_WORD_BYTES, LOAD_BYTES):
            excess_bytes = offset + LOAD_BYTES - self.sizes[pending]
            chunk = chunks[self.starts[pending] + offset] << (
                8 * excess_bytes.clip(0)
            ).view(np.uint64)
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[excess_bytes < 0]
        return hashes

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        """Return the words at the given indices."""
        boundaries = np.stack([self.starts, self.starts + self.sizes], axis=1).ravel()
        gaps_and_words = to_binary_array(self.data, np.diff(boundaries, prepend=0))
        return gaps_and_words.take(2 * indices + 1)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the size of each string."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from concatenated bytes and sizes; the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slices(values: pa.Array, target_bytes: int) -> Iterator[tuple[int, int]]:
    """Return (offset, length) pairs that split a string or list array at about `target_bytes`."""
    if pa.types.is_list(values.type):
        sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    return zip(
        *find_equal_runs(sizes_to_offsets(sizes + ROW_BYTES)[:-1] // target_bytes)
    )


def make_sliced_udf(
    func: Callable[..., pa.Array], result_type: str, target_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF whose memory use depends on `target_bytes`, not the session batch size.

    `func` is called on slices of the arguments, split by the byte size of the first argument.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset, length in slices(batch.field(0), target_bytes):
                yield func(*batch.slice(offset, length).flatten())

    udf = arrow_udf(apply_in_slices, result_type)
    return lambda *cols: udf(
        struct(*(col.alias(f"arg{i}") for i, col in enumerate(cols)))
    )
