"""A counting quotient filter for 64-bit fingerprints, with vectorized construction and decoding.

A fingerprint's leading bits (the quotient) select its home slot; only the remaining bits are stored. Remainders with
the same quotient form a sorted run that starts at the home slot or the first free slot after it. Because the slots
keep all fingerprints in sorted order, filters of any size can be merged losslessly (Pandey, Bender, Johnson and Patro,
"A General-Purpose Counting Filter: Making Every Bit Count").
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from hazeline.llm.common.arrays import (
    lengths_to_offsets,
    positions_in_row,
    row_sums,
    row_indices,
    run_offsets,
)

_FINGERPRINT_BITS = 64
_FLAG_BITS = 3


@dataclass(frozen=True)
class QuotientFilter:
    """A counting quotient filter, stored as an array of ``slots`` with three flags per slot.

    ``occupied`` marks the home slot of at least one fingerprint. ``run_end`` marks the last slot of a run. ``counter``
    marks a slot that holds one digit of the preceding remainder's duplicate count (its count minus one) instead of a
    remainder, least significant digit first.
    """

    remainder_bits: int
    occupied: np.ndarray
    run_end: np.ndarray
    counter: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray) -> Self:
        """Build a filter from distinct fingerprints in ascending order, using about one slot per fingerprint."""
        remainder_bits = _FINGERPRINT_BITS - max(
            1, (len(fingerprints) - 1).bit_length()
        )
        shift = np.uint64(remainder_bits)
        mask = np.uint64((1 << remainder_bits) - 1)
        quotients = (fingerprints >> shift).astype(np.int64)
        duplicate_counts = (counts - 1).astype(np.uint64)
        num_digits = sum(
            duplicate_counts >> np.uint64(low_bit) > 0
            for low_bit in range(0, _FINGERPRINT_BITS, remainder_bits)
        )

        offsets = lengths_to_offsets(1 + num_digits)
        starts = offsets[:-1] + np.maximum.accumulate(quotients - offsets[:-1])
        entry_ids = row_indices(offsets)
        entry_positions = positions_in_row(offsets)
        slot_indices = starts[entry_ids] + entry_positions
        digit_values = duplicate_counts[entry_ids] >> (
            np.maximum(entry_positions - 1, 0).astype(np.uint64) * shift
        )

        num_slots = slot_indices.max(initial=-1) + 1
        (occupied, run_end, counter), slots = np.zeros(
            (_FLAG_BITS, num_slots), bool
        ), np.zeros(num_slots, np.uint64)
        occupied[quotients] = True
        run_end[(starts + num_digits)[run_offsets(quotients)[1:] - 1]] = True
        counter[slot_indices] = entry_positions > 0
        slots[slot_indices] = (
            np.where(entry_positions > 0, digit_values, fingerprints[entry_ids]) & mask
        )
        return cls(remainder_bits, occupied, run_end, counter, slots)

    @classmethod
    def merged(cls, filters: Iterable[Self]) -> Self:
        """Merge filters into one, summing their counts. The stable sort acts as a merge of their presorted entries."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        offsets = run_offsets(fingerprints[order])
        return cls.of(
            fingerprints[order[offsets[:-1]]], row_sums(counts[order], offsets)
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints and their counts. The n-th run belongs to the n-th occupied slot."""
        runs_before = np.cumsum(self.run_end) - self.run_end
        used_slots = np.flatnonzero(np.cumsum(self.occupied) > runs_before)
        offsets = np.append(np.flatnonzero(~self.counter[used_slots]), len(used_slots))
        remainder_slots = used_slots[offsets[:-1]]
        entry_positions = positions_in_row(offsets)
        shift = np.uint64(self.remainder_bits)
        quotients = np.flatnonzero(self.occupied)[runs_before[remainder_slots]].astype(
            np.uint64
        )
        shifted_digits = self.slots[used_slots] << (
            np.maximum(entry_positions - 1, 0).astype(np.uint64) * shift
        )
        counts = row_sums(
            np.where(entry_positions > 0, shifted_digits, 1), offsets
        ).astype(np.int64)
        return quotients << shift | self.slots[remainder_slots], counts

    def to_bytes(self) -> bytes:
        """Serialize as one byte for the remainder width, followed by each slot's bit-packed flags and value."""
        bits = np.unpackbits(self.slots.astype(">u8").view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )[:, -self.remainder_bits :]
        table = np.column_stack([self.occupied, self.run_end, self.counter, bits])
        return bytes([self.remainder_bits]) + np.packbits(table).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        remainder_bits = data[0]
        bitstream = np.unpackbits(np.frombuffer(data, np.uint8)[1:])
        slot_width = _FLAG_BITS + remainder_bits
        table = bitstream[: len(bitstream) // slot_width * slot_width].reshape(
            -1, slot_width
        )
        bits = np.zeros((len(table), _FINGERPRINT_BITS), np.uint8)
        bits[:, -remainder_bits:] = table[:, _FLAG_BITS:]
        return cls(
            remainder_bits,
            *table[:, :_FLAG_BITS].T.astype(bool),
            np.packbits(bits).view(">u8").astype(np.uint64)
        )
