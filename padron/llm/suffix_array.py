"""Suffix sorting by bucket-pointer refinement.

Implements Schürmann and Stoye, "An incomplex algorithm for fast suffix array
construction" (Software: Practice and Experience, 2007). Suffixes are bucketed by their first
q bytes, and each has a *pointer* to its bucket. A bucket whose suffixes share a k-byte prefix is
sorted and split by the pointers at offset k. Its pointers are updated immediately, so later
buckets, and its own sub-buckets in the next pass, reuse the ordering computed so far.
"""

from itertools import pairwise

import numpy as np

_Q = 7
# Buckets are refined in batches of about this many suffixes, to fit in the CPU cache.
_RUN = 2**15


def build_suffix_array(data: np.ndarray, depth: float = np.inf) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` bytes."""
    # The last byte of a key distinguishes a truncated q-gram from one that ends in zeros.
    qgrams = sliding_uint64_view(np.append(data, np.zeros(8, np.uint8)), ">")[
        :-1
    ] | np.uint64(0xFF)
    truncated = qgrams[::-1][: _Q - 1]
    truncated -= np.arange(_Q - 1, 0, -1, dtype=np.uint64)[: len(truncated)]
    suffixes = np.arange(len(data))
    pointers = np.zeros(len(data) + 1, np.int64)
    unsorted, prefix_length = (
        _split_buckets(suffixes, pointers, suffixes.copy(), qgrams),
        _Q,
    )
    while len(unsorted) and prefix_length < depth:
        batches = _batch_by_bucket(unsorted, pointers[suffixes[unsorted]])
        unsorted = np.concatenate(
            [
                _refine_buckets(suffixes, pointers, batch, prefix_length)
                for batch in batches
            ]
        )
        prefix_length *= 2
    return suffixes


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view of the unsigned 64-bit integer starting at each byte offset."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def _batch_by_bucket(ranks: np.ndarray, buckets: np.ndarray) -> list[np.ndarray]:
    batch_starts = np.unique(np.searchsorted(buckets, buckets[::_RUN]))
    return [ranks[start:end] for start, end in pairwise([*batch_starts, len(ranks)])]


def _refine_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, ranks: np.ndarray, offset: int
) -> np.ndarray:
    members = suffixes[ranks]
    return _split_buckets(
        suffixes, pointers, ranks, pointers[members] << 32 | pointers[members + offset]
    )


def _split_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, ranks: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at `ranks` into one bucket per key and return the ranks still tied.

    A pointer is its bucket's last rank plus one, which reserves 0 for the end of the data.
    """
    order = np.argsort(keys)
    members = suffixes[ranks[order]]
    keys = keys[order]
    is_last = np.ones(len(keys), bool)
    is_last[:-1] = keys[1:] != keys[:-1]
    last_indices = np.flatnonzero(is_last)
    sizes = np.diff(last_indices, prepend=-1)
    suffixes[ranks] = members
    pointers[members] = np.repeat(ranks[last_indices] + 1, sizes)
    return ranks[np.repeat(sizes > 1, sizes)]
