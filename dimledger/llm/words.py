"""Vectorized word splitting and hashing of words and word n-grams for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from dimledger.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"

# Lookup tables of word bytes: anything but whitespace, or only letters, digits and non-ASCII bytes.
NOT_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixer. The result is signed, as in Spark."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_GAMMA)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def split_buffer(data: bytes, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of ``data`` between consecutive ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def load_uint64(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read ``lengths`` bytes (at most eight) at each of ``starts`` as a little-endian integer."""
    strided_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


@dataclass(frozen=True)
class Words:
    """Word spans: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word ``offsets[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, lower: bool = False, alphabet: bytes = NOT_SPACE
    ) -> Words:
        """Split texts into maximal runs of bytes in ``alphabet``. ``lower`` only affects ASCII."""
        data, bounds = to_byte_buffer(texts)
        in_word = np.frombuffer(b"\0" + data.translate(alphabet) + b"\0", bool)
        same_word = in_word[1:] & in_word[:-1]
        same_word[bounds] = False
        starts = np.flatnonzero(in_word[1:] ^ same_word)
        ends = np.flatnonzero(in_word[:-1] ^ same_word)
        return cls(
            data.lower() if lower else data,
            starts,
            ends,
            np.searchsorted(starts, bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def encode(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words, returning their indices and the dictionary."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words = split_buffer(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in eight-byte blocks."""
        lengths = self.ends - self.starts
        hashes = mix64(load_uint64(self.data, self.starts, lengths)) + lengths
        long_idx = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_idx] - 1) // 8
        byte_offsets = 8 * concat_ranges(1, block_counts)
        word_idx = np.repeat(long_idx, block_counts)
        blocks = load_uint64(
            self.data,
            self.starts[word_idx] + byte_offsets,
            lengths[word_idx] - byte_offsets,
        )
        hashes[long_idx] += RaggedArray(
            mix64(mix64(blocks) + byte_offsets), lengths_to_offsets(block_counts)
        ).sums()
        return mix64(hashes)

    def run_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word n-gram starting at each word. N-grams may cross text boundaries."""
        hashes, span = self.hashes, 1
        while span < width:
            step = min(span, width - span)
            shifted = hashes[step:]
            hashes = mix64(hashes + span)
            hashes[: len(shifted)] += shifted
            span += step
        return hashes

    def shingle_sets(self, width: int) -> RaggedArray:
        """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

        A shorter text yields one shingle of all its words; a text with no words yields none.
        """
        counts = self.counts
        text_starts = self.offsets[:-1]
        lengths = np.where(counts < width, counts > 0, counts - width + 1)
        shingles = RaggedArray(
            self.run_hashes(width)[concat_ranges(text_starts, lengths)],
            lengths_to_offsets(lengths),
        )
        short_idx = np.flatnonzero((counts > 0) & (counts < width))
        word_hashes = RaggedArray(self.hashes, self.offsets).take(short_idx)
        positional_hashes = mix64(
            word_hashes.values - concat_ranges(1, word_hashes.lengths)
        )
        shingles.values[shingles.offsets[short_idx]] = RaggedArray(
            positional_hashes, word_hashes.offsets
        ).sums()
        return shingles.distinct()
