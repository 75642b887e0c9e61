"""Encode batches of texts as token ids, with few tokenizer calls and bounded memory."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dimledger.llm.vocabulary import encode_texts, load_tokenizer
from dimledger.llm.words import Words, to_byte_buffer

ID_BYTES = 4

# Size limit for each worker's cache of words and token ids. Frequent words appear early, so the
# cache needs no eviction.
_CACHE_BYTES = 24 << 20

# A tokenizer call costs more than encoding a word, so uncached words are batched. They are joined
# with a single-token separator that marks where each word ends.
_WORDS_PER_CALL, _MARK = 128, "~"

_PROBE_TEXT = "It's  a test,\n\n 12 34\tof ! ? white\r\nspace "


class Encoder:
    """Tokenizes texts, caching token ids per word if whitespace acts only as a word delimiter."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._mark, text_ids, *ids_per_word = encode_texts(
            self._tokenizer, [_MARK, _PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self._by_word = len(self._mark) == 1 and text_ids == [
            token for ids in ids_per_word for token in ids
        ]
        # Cached words and their token ids, plus a sorted index from word hash to cache position.
        self._words = self._ids = pa.array([b""])
        self._hashes = np.zeros(1, np.int64)
        self._places = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        if self._by_word:
            words = Words.split(texts)
            codes, dictionary = words.encode()
            ids, positions = self._look_up(dictionary.cast(pa.binary()))
            data, offsets = to_byte_buffer(ids.take(positions[codes]))
            offsets = offsets[words.offsets]
        else:
            data, offsets = to_byte_buffer(
                pa.array(self._each(texts.cast(pa.binary()).to_pylist()))
            )
        pa.default_memory_pool().release_unused()
        return np.frombuffer(data, np.uint32), offsets // ID_BYTES

    def _look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Look up the distinct ``words`` in the cache and tokenize any misses.

        Returns:
            An array of packed token ids and the position of each word in that array.
        """
        hashes = Words.split(words).hashes
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        slots = np.searchsorted(self._hashes, hashes)
        positions = self._places.take(slots, mode="clip")
        misses = np.flatnonzero(pc.not_equal(self._words.take(positions), words))
        positions[misses] = len(self._words) + np.arange(len(misses))
        encoded = pa.array(self._together(words.take(misses).to_pylist()), pa.binary())
        ids = pa.concat_arrays([self._ids, encoded])
        if self._words.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._places = np.insert(self._places, slots[misses], positions[misses])
        return ids, positions[np.argsort(order)]

    def _together(self, words: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            (ids,) = self._each([f" {_MARK} ".encode().join([*batch, b""])])
            ends = ID_BYTES * np.flatnonzero(
                np.frombuffer(ids, np.uint32) == self._mark[0]
            )
            if len(ends) == len(batch):
                spans = pairwise([-ID_BYTES, *ends.tolist()])
                yield from (ids[prev_end + ID_BYTES : end] for prev_end, end in spans)
            else:
                yield from self._each(batch)

    def _each(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            array("I", ids).tobytes() for ids in encode_texts(self._tokenizer, decoded)
        ]
