"""Elias-Fano coding: sorted 64-bit numbers in little more than two bits beyond their distinguishing ones."""

from __future__ import annotations

import numpy as np


# Of each byte: the places of its ones from the lowest bit, then those of its zeros.
_PLACES = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int8), axis=1, kind="stable")


def _place_of_one(words: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Place of the one with this ``number``, from 0, in each 64-bit word: first its byte, then its bit."""
    parts = words.view(np.uint8).reshape(-1, 8)
    ones = np.bitwise_count(parts).cumsum(axis=1, dtype=np.uint8)
    byte = (ones <= number[:, None]).sum(axis=1)
    row = np.arange(len(words))
    part = parts[row, byte]
    return byte * 8 + _PLACES[part, number - ones[row, byte] + np.bitwise_count(part)]


def encode(values: np.ndarray, universe_bits: int) -> list[np.ndarray]:
    """Arrays for ``Monotone``. ``values`` are sorted, distinct and below ``2 ** universe_bits``."""
    low_bits = max(0, min(universe_bits - max(len(values), 1).bit_length(), 57))
    high = (values >> np.uint64(low_bits)).astype(np.int64)
    buckets = int(high[-1]) + 1 if len(values) else 1
    bits = np.zeros(-(-(len(values) + buckets) // 64) * 64, np.uint8)
    bits[high + np.arange(len(values))] = 1
    ones = np.packbits(bits, bitorder="little").view("<u8")
    zeros_before = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(ones).astype(np.int64))]).astype(np.uint32)
    single = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :low_bits]
    low = np.concatenate([np.packbits(single.ravel(), bitorder="little"), np.zeros(8, np.uint8)])
    return [np.array([len(values), low_bits, buckets], np.int64), ones, zeros_before, low]


class Monotone:
    """A coded sequence that is searched where it lies, for instance in a memory-mapped file."""

    def __init__(self, arrays: list[np.ndarray]):
        (self.size, self.low_bits, self.buckets), self.ones, self.zeros_before, low = arrays
        self.low = np.ndarray((max(len(low) - 7, 1),), "<u8", low, strides=(1,))
        self.ones_before = np.arange(len(self.zeros_before)) * 64 - self.zeros_before

    def _bucket_end(self, bucket: np.ndarray) -> np.ndarray:
        """Number of values up to the end of each bucket: the place of the bucket's zero, less the zeros before it."""
        word = np.searchsorted(self.zeros_before, bucket.astype(np.uint32), side="right") - 1
        rest = bucket - self.zeros_before[word]
        return word * 64 + _place_of_one(~self.ones[word], rest) - bucket

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at these positions: the place of each one's bit, less the ones before it, gives its high bits."""
        word = np.searchsorted(self.ones_before, places, side="right") - 1
        place = _place_of_one(self.ones[word], places - self.ones_before[word])
        return ((word * 64 + place - places).astype(np.uint64) << np.uint64(self.low_bits)) | self._low(places)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted number, -1 if absent: the first of its bucket's values that isn't smaller decides."""
        high = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
        inside = np.flatnonzero(high < self.buckets)
        result = np.full(len(wanted), -1)
        if not self.size or not len(inside):
            return result
        high, rest = high[inside], wanted[inside] & np.uint64((1 << int(self.low_bits)) - 1)
        at, end = np.where(high > 0, self._bucket_end(np.maximum(high - 1, 0)), 0), self._bucket_end(high)
        stop, open_ = end.copy(), np.flatnonzero(at < end)
        while len(open_):  # halve each bucket's run, which may be long where numbers cluster
            middle = (at[open_] + stop[open_]) >> 1
            smaller = self._low(middle) < rest[open_]
            at[open_[smaller]] = middle[smaller] + 1
            stop[open_[~smaller]] = middle[~smaller]
            open_ = open_[at[open_] < stop[open_]]
        within = np.flatnonzero(at < end)
        same = within[self._low(at[within]) == rest[within]]
        result[inside[same]] = at[same]
        return result

    def _low(self, at: np.ndarray) -> np.ndarray:
        """Low bits of the values at these positions."""
        bit = at * self.low_bits
        return (self.low[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << int(self.low_bits)) - 1)
