"""Elias-Fano coding of a rising sequence of offsets, with select.

Each value is split: its low bits are stored as they are, and its high part is written in
unary, as a set bit at position high + index of a bit string. That takes about two bits
more per value than the logarithm of the average gap. The positions of every 64th set bit
are kept so that one value is found without reading the whole string.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE_EVERY = 64


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values`` must not fall; equal values are allowed."""
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", b"")
        values = values.astype(np.int64)
        width = max(0, (int(values[-1]) // n).bit_length() - 1)
        low = (values[:, None] >> np.arange(width) & 1).astype(np.uint8)
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        pack = lambda bits: np.packbits(bits, bitorder="little").tobytes()
        return cls(n, width, pack(low.ravel()), pack(high), ones[::SAMPLE_EVERY].astype("<u4").tobytes())

    def _low(self, index: np.ndarray) -> np.ndarray:
        bits = np.frombuffer(self.low, np.uint8)
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        return ((bits[at >> 3] >> (at & 7) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def select(self, index: int) -> int:
        """The value at ``index``, read from the nearest sampled position on."""
        start = int(np.frombuffer(self.samples, "<u4")[index // SAMPLE_EVERY])
        want, at = index % SAMPLE_EVERY, start >> 3
        bits = np.frombuffer(self.high, np.uint8)
        skip = start & 7
        while True:
            ones = np.flatnonzero(np.unpackbits(bits[at : at + 64], bitorder="little")[skip:]) + skip
            if want < len(ones):
                position = at * 8 + int(ones[want])
                return (position - index << self.low_bits) + int(self._low(np.array([index]))[0])
            want, at, skip = want - len(ones), at + 64, 0

    def decode(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        index = np.arange(self.count)
        return (ones - index << self.low_bits) + self._low(index)
