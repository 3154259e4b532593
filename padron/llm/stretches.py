"""Split texts into chunks, bucketed so that each bucket's suffixes can be sorted independently.

A *window* is the first `length` bytes of a suffix. Its `bucket` is its minimizer (the q-gram with
the smallest hash), so identical windows share a bucket regardless of position. Most adjacent
windows do too, so each run of them is shuffled as a single *chunk* of text, which takes about a
tenth of the bytes needed to shuffle the windows individually.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.recfunctions import repack_fields
from numpy.lib.stride_tricks import sliding_window_view

from padron.llm.arrays import lengths_to_offsets, owners, places
from padron.llm.suffix_array import sliding_uint64_view, build_suffix_array
from padron.llm.words import GOLDEN_GAMMA

MAX_RANK = 2**63 - 1

_WINDOW_BATCH_SIZE = 2**17
_SORT_BATCH_SIZE = 2_048
_PRUNING_BATCH_SIZE = 8_192
# Hashes only select candidates, so they can be truncated to share a signed integer with a count.
_BUCKET_BITS = 47


class ChunkBatch(NamedTuple):
    """A `data` slice at `offset`, with each chunk's start, window count, text index and bucket."""

    data: np.ndarray
    offset: int
    starts: np.ndarray
    counts: np.ndarray
    texts: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Chunking and duplicate detection for sliding windows of `length` bytes (at least 8)."""

    length: int

    def __post_init__(self):
        if self.length < 8:
            raise ValueError(
                f"A repeat must be at least 8 bytes long, not {self.length}"
            )

    @property
    def gram(self) -> int:
        """The length of the q-grams used as minimizers."""
        return max(self.length // 2 - 1, 8)

    @property
    def most(self) -> int:
        """The maximum number of windows per chunk. The average is about half of this."""
        return self.length - self.gram + 1

    @cached_property
    def layout(self) -> np.dtype:
        """The structured dtype of a chunk record.

        `windows` is the window count, `start` the byte offset in `block`, and `rank` the rank of
        the source text. A resolved (`known`) chunk carries no text bytes. It duplicates an earlier
        text, unless `twin` is nonzero: then each window is removed if and only if the window at
        that relative byte offset in the block is removed.
        """
        return np.dtype(
            [
                ("rank", "i8"),
                ("block", "i8"),
                ("known", "?"),
                ("crowded", "?"),
                ("start", "i4"),
                ("twin", "i4"),
                ("windows", np.min_scalar_type(self.most)),
                ("text", "u1", self.length + self.most - 1),
                ("bucket", "i8"),
            ]
        )

    def cut(self, data: np.ndarray, text_offsets: np.ndarray) -> Iterator[ChunkBatch]:
        """Split concatenated texts into chunks, yielding batches of bounded size."""
        for offset in range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE):
            batch_data = data[offset : offset + _WINDOW_BATCH_SIZE + self.length - 1]
            buckets = self._buckets(batch_data)
            starts, counts, text_indices = self._runs(buckets, text_offsets - offset)
            yield ChunkBatch(
                batch_data, offset, starts, counts, text_indices, buckets[starts]
            )

    def spell(
        self, batch: ChunkBatch, selected: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Build full records for the selected chunks of a batch, given the rank of each text."""
        chunks = self._spell(batch.data, batch.starts[selected], batch.counts[selected])
        chunks["rank"], chunks["bucket"] = (
            ranks[batch.texts[selected]],
            batch.buckets[selected],
        )
        chunks["start"] = batch.offset + batch.starts[selected]
        return chunks

    def repeats(self, chunks: np.ndarray) -> np.ndarray:
        """Return runs of windows that also occur in a text of smaller rank, as `known` chunks."""
        is_known = chunks["known"]
        duplicates = [
            self._known(batch, self._repeated(batch))
            for batch in _iter_multi_rank_buckets(chunks, ~is_known)
        ]
        return np.concatenate([chunks[is_known], *duplicates])

    def thin_out(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Resolve duplicates among these chunks and assign the remaining windows to finer buckets.

        Among identical windows, only those with the smallest rank stay unresolved, and identical
        chunks within a text are deduplicated. Each remaining window becomes its own chunk,
        bucketed by a hash of all its bytes.
        """
        order = np.argsort(chunks["bucket"], kind="stable")
        for batch_start in range(0, len(order), _PRUNING_BATCH_SIZE):
            unique_chunks, duplicate_refs = self._without_twins(
                chunks[order[batch_start:][:_PRUNING_BATCH_SIZE]]
            )
            is_duplicate = self._repeated(unique_chunks)
            row, column = np.nonzero(~is_duplicate & self._holds(unique_chunks))
            data, starts = (
                unique_chunks["text"].ravel(),
                row * unique_chunks["text"].shape[1] + column,
            )
            window_chunks = self._spell(data, starts, np.ones(len(row), int))
            words = sliding_uint64_view(data)
            window_chunks["bucket"] = _hash_to_bucket(
                words[starts + offset] for offset in _uint64_offsets(self.length)
            )
            _set_part_positions(window_chunks, unique_chunks[row], column)
            yield from (
                duplicate_refs,
                self._known(unique_chunks, is_duplicate),
                window_chunks,
            )

    def _buckets(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimum q-gram hash, using a sliding minimum over doubling spans."""
        words = sliding_uint64_view(data).copy()
        n_grams = len(data) - self.gram + 1
        min_hashes = _hash_to_bucket(
            words[offset : offset + n_grams] for offset in _uint64_offsets(self.gram)
        )
        span = 1
        while span < self.most:
            step = min(span, self.most - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return min_hashes

    def _runs(
        self, buckets: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each chunk's start, window count and text index. No chunk spans two texts."""
        is_run_start = np.append(True, buckets[1:] != buckets[:-1])
        boundaries = np.concatenate([text_offsets, text_offsets - self.length + 1])
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(buckets))]] = True
        starts = np.flatnonzero(is_run_start)
        counts = np.diff(starts, append=len(buckets))
        text_indices = np.searchsorted(text_offsets, starts, "right") - 1
        chunk_offsets = lengths_to_offsets(
            -(-counts // self.most)
            * (starts + self.length <= text_offsets[text_indices + 1])
        )
        run = owners(chunk_offsets)
        offset_in_run = places(chunk_offsets) * self.most
        return (
            starts[run] + offset_in_run,
            np.minimum(counts[run] - offset_in_run, self.most),
            text_indices[run],
        )

    def _spell(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        chunks = np.zeros(len(starts), self.layout)
        width = self._in_use.shape[1]
        text_view = sliding_window_view(
            np.append(data, np.zeros(width, np.uint8)), width
        )
        chunks["text"], chunks["windows"] = (
            text_view[starts] * self._in_use[counts],
            counts,
        )
        return chunks

    def _without_twins(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate chunks per text, returning first occurrences and `known` back-references."""
        first_indices, inverse = _unique_by_fields(
            chunks, "text", "windows", "rank", "block"
        )
        ref_offsets = chunks["start"][first_indices][inverse] - chunks["start"]
        duplicate_refs = self._known(
            chunks, self._holds(chunks) & (ref_offsets != 0)[:, None]
        )
        duplicate_refs["twin"] = ref_offsets[ref_offsets != 0]
        return chunks[first_indices], duplicate_refs

    def _repeated(self, chunks: np.ndarray) -> np.ndarray:
        """Return a (chunk, window) mask of windows that also occur in a chunk of smaller rank."""
        first_indices, inverse = _unique_by_fields(chunks, "text", "windows")
        unique_chunks = chunks[first_indices]
        np.minimum.at(unique_chunks["rank"], inverse, chunks["rank"])
        return self._first_ranks(unique_chunks)[inverse] < chunks["rank"][:, None]

    def _first_ranks(self, chunks: np.ndarray) -> np.ndarray:
        """Return each window's minimum rank. Identical windows are adjacent in the suffix array."""
        byte_mask = self._in_use[chunks["windows"]]
        window_mask = self._holds(chunks)
        data = chunks["text"][byte_mask]
        window_id_grid = np.full(byte_mask.shape, -1, np.int32)
        window_id_grid[:, : self.most][window_mask] = np.flatnonzero(window_mask)
        suffixes = build_suffix_array(data, self.length)
        window_ids = window_id_grid[byte_mask][suffixes]
        starts = suffixes[window_ids >= 0]
        window_ids = window_ids[window_ids >= 0]

        is_group_start = np.arange(len(starts)) == 0
        words = sliding_uint64_view(data).copy()
        for offset in _uint64_offsets(self.length):
            is_group_start[1:] |= np.diff(words[starts + offset]) != 0
        group_min_ranks = np.minimum.reduceat(
            chunks["rank"][window_ids // self.most], np.flatnonzero(is_group_start)
        )
        min_ranks = np.full(window_mask.size, MAX_RANK)
        min_ranks[window_ids] = group_min_ranks[np.cumsum(is_group_start) - 1]
        return min_ranks.reshape(window_mask.shape)

    def _known(self, chunks: np.ndarray, is_duplicate: np.ndarray) -> np.ndarray:
        row, column = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        runs = np.zeros(len(row) // 2, self.layout)
        _set_part_positions(runs, chunks[row[::2]], column[::2])
        runs["known"], runs["windows"] = True, column[1::2] - column[::2]
        runs["bucket"] = _hash_to_bucket(
            runs[name].astype(np.uint64) for name in ("start", "block")
        )
        return runs

    def _holds(self, chunks: np.ndarray) -> np.ndarray:
        return np.arange(self.most) < chunks["windows"][:, None]

    @cached_property
    def _in_use(self) -> np.ndarray:
        """Masks of the valid bytes in a chunk's `text`, indexed by window count."""
        return (
            np.arange(self.length + self.most - 1)
            < np.c_[: self.most + 1] + self.length - 1
        )


def _iter_multi_rank_buckets(
    chunks: np.ndarray, selected: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the selected chunks from buckets with multiple ranks, in batches of whole buckets."""
    rows = np.flatnonzero(selected)
    if not len(rows):
        return
    buckets = chunks["bucket"][rows]
    order = np.argsort(buckets)
    rows, bucket_starts = rows[order], np.flatnonzero(
        np.diff(buckets[order], prepend=-1)
    )
    ranks = chunks["rank"][rows]
    is_multi_rank = np.minimum.reduceat(ranks, bucket_starts) != np.maximum.reduceat(
        ranks, bucket_starts
    )
    sizes = np.diff(bucket_starts, append=len(rows))
    rows, offsets = (
        rows[np.repeat(is_multi_rank, sizes)],
        lengths_to_offsets(sizes[is_multi_rank])[:-1],
    )
    batch_starts = offsets[np.diff(offsets // _SORT_BATCH_SIZE, prepend=-1) > 0]
    yield from (
        chunks[rows[start:end]] for start, end in pairwise([*batch_starts, len(rows)])
    )


def _unique_by_fields(
    chunks: np.ndarray, *fields: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-occurrence and inverse indices that deduplicate chunks by `fields`."""
    packed = repack_fields(chunks[list(fields)])
    return np.unique(
        packed.view(f"V{packed.itemsize}"), return_index=True, return_inverse=True
    )[1:]


def _set_part_positions(
    parts: np.ndarray, parent_chunks: np.ndarray, offsets: np.ndarray
) -> None:
    parts["rank"], parts["block"] = parent_chunks["rank"], parent_chunks["block"]
    parts["start"] = parent_chunks["start"] + offsets


def _uint64_offsets(n_bytes: int) -> list[int]:
    """Return the byte offsets of the 64-bit words that cover `n_bytes` bytes."""
    return [*range(0, n_bytes - 8, 8), n_bytes - 8]


def _hash_to_bucket(parts: Iterator[np.ndarray]) -> np.ndarray:
    hashes = next(parts) * GOLDEN_GAMMA
    for part in parts:
        hashes ^= hashes >> 32
        hashes += part
        hashes *= GOLDEN_GAMMA
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
