"""Compact bitmap sketches that give an upper bound on the overlap of two shingle sets.

A set's sketch has four to eight bits per shingle, and each shingle flips the bit that it hashes to.
Shared shingles cancel under XOR, so the Hamming distance between two sketches is a lower bound on
the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter: speeding up
exact set similarity joins with bitwise operations", 2020). Sizes are powers of two, so a longer
sketch can be XOR-folded to the size of a shorter one.
"""

from functools import cache

import numpy as np
import pyarrow as pa

from padron.llm.arrays import to_binary_array, lengths_to_offsets

_MIN_BITS_PER_SHINGLE = 4
_MIN_SKETCH_BITS = 512


def build_sketches(shingles: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a bitmap sketch for each set in the flat `shingles` array, delimited by `offsets`."""
    sizes = np.diff(offsets)
    min_bits = np.maximum(sizes * _MIN_BITS_PER_SHINGLE, _MIN_SKETCH_BITS)
    num_bits = 1 << np.ceil(np.log2(min_bits)).astype(int)
    bit_offsets = lengths_to_offsets(num_bits)
    bitmap = np.zeros(bit_offsets[-1], np.uint8)
    bit_positions = shingles.view(np.int64) & (num_bits - 1).repeat(sizes)
    np.bitwise_xor.at(
        bitmap, bit_offsets[:-1].repeat(sizes) + bit_positions, np.uint8(1)
    )
    return to_binary_array(np.packbits(bitmap), bit_offsets // 8)


class SketchTable:
    """Bitmap sketches of mixed sizes, grouped for vectorized comparison with a query sketch."""

    def __init__(self, sketches: list[bytes]):
        self._outlines = sketches
        sizes = np.array([len(sketch) for sketch in sketches])
        self._rows = {
            size: np.flatnonzero(sizes == size) for size in np.unique(sizes).tolist()
        }
        self._folded = cache(self._fold_all)

    def differences(self, sketch: bytes) -> np.ndarray:
        """Return a lower bound on the size of each set's symmetric difference with the query set."""
        distances = np.zeros(len(self._outlines), np.int64)
        for size, rows in self._rows.items():
            common_size = min(size, len(sketch))
            differing_bits = self._folded(size, common_size) ^ _xor_fold(
                [sketch], common_size
            )
            distances[rows] = np.bitwise_count(differing_bits).sum(axis=1)
        return distances

    def _fold_all(self, size: int, common_size: int) -> np.ndarray:
        return _xor_fold([self._outlines[row] for row in self._rows[size]], common_size)


def _xor_fold(sketches: list[bytes], size: int) -> np.ndarray:
    chunks = np.frombuffer(b"".join(sketches), np.uint64).reshape(
        len(sketches), -1, size // 8
    )
    return np.bitwise_xor.reduce(chunks, axis=1)
