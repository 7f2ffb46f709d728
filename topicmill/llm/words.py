"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables from byte to character class. A word is a run of bytes of the same nonzero class.
WHITESPACE_SPLIT_TABLE = bytes(
    chr(byte) not in string.whitespace for byte in range(256)
)
PUNCTUATION_SPLIT_TABLE = bytes(
    2 if chr(byte) in string.punctuation else char_class
    for byte, char_class in enumerate(WHITESPACE_SPLIT_TABLE)
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte offsets of the words in ``data``, a buffer of UTF-8 texts each followed by a space."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        split_table: bytes = WHITESPACE_SPLIT_TABLE,
        lower: bool = False,
    ) -> WordSpans:
        """Tokenize ``texts``, treating nulls as empty. ``lower`` lowercases ASCII letters only."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        delimited = pc.binary_join_element_wise(texts.fill_null(empty), empty, space)
        text_offsets = segment_offsets(pc.binary_length(delimited).to_numpy())
        # Pad the buffer so that an 8-byte read from any position in a word stays in bounds.
        data = delimited.buffers()[2][: text_offsets[-1]].to_pybytes() + b" " * 8
        char_classes = np.frombuffer(b"\0" + data.translate(split_table), np.uint8)
        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1])
        start_indices = np.flatnonzero(char_classes[1:][boundaries] != 0)
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        words_per_text = np.diff(np.searchsorted(starts, text_offsets))
        return cls(
            data.lower() if lower else data, text_offsets, starts, ends, words_per_text
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give uncorrelated hashes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        salt = mix64(np.array([seed + 1], np.uint64))

        def hash_chunks(starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
            return mix64(mix64(chunks ^ salt) + n_remaining.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_extra_chunks)
        offsets = 8 * segment_positions(n_extra_chunks) + 8
        extra_hashes = hash_chunks(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_indices] += segment_sums(extra_hashes, n_extra_chunks)
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` consecutive hashes, indexed by start position."""
    width = 1
    while width < ngram_size:
        step = min(width, ngram_size - width)
        hashes = mix64(hashes[:-step] * _GOLDEN + hashes[step:])
        width += step
    return hashes


def full_window_mask(lengths: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the elements that start a full window within their segment."""
    return segment_positions(lengths) <= np.repeat(lengths - window_size, lengths)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment of ``values``. Empty segments sum to 0."""
    nonempty_sums = np.add.reduceat(values, segment_offsets(lengths)[:-1][lengths > 0])
    sums = np.zeros((len(lengths), *values.shape[1:]), nonempty_sums.dtype)
    sums[lengths > 0] = nonempty_sums
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert contiguous segments to an Arrow list array."""
    return pa.ListArray.from_arrays(segment_offsets(lengths), values)


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack segments into an Arrow binary array, which Spark transfers far faster than lists."""
    buffers = [
        None,
        pa.py_buffer(segment_offsets(lengths) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_binary_array(segments: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column produced by ``to_binary_array`` into a flat array."""
    joined = pc.binary_join(
        to_list_array(segments.combine_chunks(), [len(segments)]),
        pa.scalar(b"", segments.type),
    )
    return np.frombuffer(joined[0].as_buffer(), dtype)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
