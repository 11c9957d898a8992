"""Elias-Fano encoding of sorted integers, with random access (select) that avoids a full decode.

n values below u take about 2 + log2(u / n) bits each. The low bits of all values are bit-packed
contiguously. The high bits are unary-encoded: value i sets bit ``high + i`` of a bit vector.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

# Store the position of every 256th set bit, at a cost of 1/8 bit per value.
SAMPLE_INTERVAL = 256
_HEADER = struct.Struct("<IB")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. Binary layout: count (4 bytes), low_bits (1), samples, lows, highs."""

    count: int
    low_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode up to 2^30 non-decreasing unsigned 64-bit values."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]) or len(values) > 2**30:
            raise ValueError("Expected at most 2^30 values in ascending order")
        avg_gap = int(values[-1]) // len(values) if len(values) else 0
        low_bits = max(avg_gap.bit_length() - 1, 0)
        lows = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & 1
        positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(positions.max(initial=-1) + 1, bool)
        highs[positions] = True
        samples = positions[::SAMPLE_INTERVAL].astype("<u4")
        return cls(
            len(values), low_bits, samples, _pack(lows.astype(bool)), _pack(highs)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        count, low_bits = _HEADER.unpack_from(data)
        samples = np.frombuffer(data, "<u4", -(-count // SAMPLE_INTERVAL), _HEADER.size)
        packed = np.frombuffer(data, np.uint8)[_HEADER.size + samples.nbytes :]
        low_bytes = -(-count * low_bits // 8)
        return cls(count, low_bits, samples, packed[:low_bytes], packed[low_bytes:])

    def to_bytes(self) -> bytes:
        arrays = (self.samples, self.lows, self.highs)
        return _HEADER.pack(self.count, self.low_bits) + b"".join(
            map(np.ndarray.tobytes, arrays)
        )

    def select(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the values at indices ``[start, end)``, reading only the surrounding bits."""
        end = self.count if end is None else end
        if not 0 <= start <= end <= self.count:
            raise IndexError(
                f"The range {start}:{end} is outside the {self.count} values"
            )
        if start == end:
            return np.zeros(0, np.uint64)
        start_sample = start // SAMPLE_INTERVAL
        end_sample = -(-end // SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        positions = start_bit + np.flatnonzero(_unpack(self.highs, start_bit, end_bit))
        highs = positions[start % SAMPLE_INTERVAL :][: end - start] - np.arange(
            start, end
        )
        bits = _unpack(self.lows, start * self.low_bits, end * self.low_bits).astype(
            np.uint64
        )
        lows = bits.reshape(end - start, self.low_bits) << np.arange(
            self.low_bits, dtype=np.uint64
        )
        return highs.astype(np.uint64) << self.low_bits | lows.sum(
            axis=1, dtype=np.uint64
        )


def _pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 :][: stop - start]
