"""A counting quotient filter (Pandey, Bender, Johnson and Patro, SIGMOD 2017), built in bulk."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from dimledger.llm.arrays import run_starts

# Fingerprint bits, quotient bits, bytes per count, and slots in use.
_HEADER = struct.Struct("<BBBI")


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints, each ``bits`` bits wide.

    A fingerprint's high bits (the quotient) identify its home slot and are not stored. Remainders
    with the same quotient form a sorted run, and runs are ordered by quotient, so the n-th occupied
    quotient maps to the n-th run. Fingerprints can therefore be read back in ascending order, and
    filters merge losslessly like sorted lists. A built filter does not support inserts, so no empty
    slots are reserved between runs.

    Attributes:
        occupied: For each quotient, whether it has a run.
        run_ends: For each slot, whether a run ends there.
    """

    bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> CountingQuotientFilter:
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merge(
        cls, filters: Iterable[CountingQuotientFilter], bits: int
    ) -> CountingQuotientFilter:
        """Merge one or more filters by summing their counts.

        As the filter grows, bits move from the remainder to the quotient.
        """
        fingerprints, counts = map(
            np.concatenate, zip(*(f.items() for f in filters), strict=True)
        )
        order = np.argsort(fingerprints, kind="stable")
        starts = run_starts(fingerprints[order])
        totals = np.add.reduceat(counts[order], starts)
        return cls._from_sorted(fingerprints[order[starts]], totals, bits)

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> CountingQuotientFilter:
        quotient_bits = min(bits, len(fingerprints).bit_length())
        quotients, remainders = np.divmod(fingerprints, 1 << (bits - quotient_bits))
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        return cls(
            bits, occupied, np.diff(quotients, append=-1) != 0, remainders, counts
        )

    @property
    def quotient_bits(self) -> int:
        return len(self.occupied).bit_length() - 1

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        run_ids = np.cumsum(self.run_ends) - self.run_ends
        quotients = np.flatnonzero(self.occupied)[run_ids]
        return (
            quotients << (self.bits - self.quotient_bits) | self.remainders,
            self.counts,
        )

    def to_bytes(self) -> bytes:
        count_bytes = _bits_to_bytes(int(self.counts.max(initial=0)).bit_length())
        parts = [
            _HEADER.pack(self.bits, self.quotient_bits, count_bytes, len(self.counts)),
            np.packbits(self.occupied),
            np.packbits(self.run_ends),
            _pack_ints(self.remainders, _bits_to_bytes(self.bits - self.quotient_bits)),
            _pack_ints(self.counts, count_bytes),
        ]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        bits, quotient_bits, count_bytes, num_slots = _HEADER.unpack_from(data)
        remainder_bytes = _bits_to_bytes(bits - quotient_bits)
        sizes = [
            _bits_to_bytes(1 << quotient_bits),
            _bits_to_bytes(num_slots),
            num_slots * remainder_bytes,
        ]
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        occupied, run_ends, remainders, counts = np.split(body, np.cumsum(sizes))
        return cls(
            bits,
            np.unpackbits(occupied, count=1 << quotient_bits).view(bool),
            np.unpackbits(run_ends, count=num_slots).view(bool),
            _unpack_ints(remainders.reshape(num_slots, remainder_bytes)),
            _unpack_ints(counts.reshape(num_slots, count_bytes)),
        )


def _bits_to_bytes(bits: int) -> int:
    return (bits + 7) // 8


def _pack_ints(values: np.ndarray, width: int) -> bytes:
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack_ints(low_bytes: np.ndarray) -> np.ndarray:
    values = np.zeros((len(low_bytes), 8), np.uint8)
    values[:, : low_bytes.shape[1]] = low_bytes
    return values.view("<i8").ravel()
