"""Order MinHash text sketches, and sequence alignment to verify the candidate pairs they produce.

A text is represented as a sequence of word shingles. The *similarity* of two texts is the number of
aligned shingles divided by the number of shingles in either text. This equals their Jaccard
similarity if the shared shingles appear in the same order, and is lower if passages were moved.

The sketch follows Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the
edit distance" (Bioinformatics, 2019).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from padron.llm.arrays import to_list_array, lengths_to_offsets, owners, places
from padron.llm.outlines import SketchTable, build_sketches
from padron.llm.words import GOLDEN_GAMMA, mix64, hash_shingles, word_codes

_POSITION_MASK = np.uint64(2**32 - 1)
_SELECTED_SENTINEL = np.uint64(2**64 - 1)
_NARROW_BAND_WIDTH = 64
_ROWS_PER_WINDOW = 512


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Each of the `bands` hash permutations selects a text's `picks` lowest-ranked shingles, in text
    order. Texts with similarity s collide in a band with probability about s ** `picks`, so the
    defaults miss one pair in 40,000 at the threshold, and fewer above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 4
    bands: int = 20

    def sketch(self, texts: pa.StringArray) -> pa.ListArray:
        """Return each text's LSH bucket per band, or an empty list for a text without words."""
        hashes, offsets = hash_shingles(word_codes(texts), self.shingle_words)
        shingle_ids = label_occurrences(hashes, offsets)
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        seeds = mix64(np.arange(1, self.bands + 1, dtype=np.uint64)) | 1
        buckets = np.column_stack(
            [self._bucket(shingle_ids, starts, seed) for seed in seeds]
        )
        return to_list_array(
            buckets.view(np.int64).ravel(), lengths_to_offsets(has_words * self.bands)
        )

    def tally_shingles(self, words: pa.ListArray, num_cells: int) -> np.ndarray:
        """Count the shingles that hash to each of `num_cells` cells."""
        shingle_ids = label_occurrences(*hash_shingles(words, self.shingle_words)).view(
            np.int64
        )
        return np.bincount(shingle_ids % num_cells, minlength=num_cells)

    def rarest_shingles(self, words: pa.ListArray, tally: np.ndarray) -> pa.ListArray:
        """Return each text's prefix-filter shingles, rarest first. Near-duplicates always share one.

        Near-duplicates lack at most 1 - `threshold` of each other's shingles, so under any global
        order their prefixes of that length plus one overlap (Chaudhuri, Ganti and Kaushik, ICDE
        2006). In the shorter text the shared shingle lies in a still shorter prefix, flagged `leads`.
        """
        hashes, offsets = hash_shingles(words, self.shingle_words)
        shingle_ids = label_occurrences(hashes, offsets).view(np.int64)
        lengths = np.diff(offsets)
        order = np.lexsort(
            (shingle_ids, tally[shingle_ids % len(tally)], owners(offsets))
        )
        prefix_lengths = (
            lengths - np.ceil(lengths * self.threshold - 1e-9).astype(np.int64) + 1
        )
        in_prefix = places(offsets) < prefix_lengths.repeat(lengths)
        in_short_prefix = places(offsets) <= (
            lengths - self._matches_needed(2 * lengths)
        ).repeat(lengths)
        entries = pa.StructArray.from_arrays(
            [shingle_ids[order], in_short_prefix], names=["bucket", "leads"]
        )
        return to_list_array(
            entries.filter(in_prefix), lengths_to_offsets(prefix_lengths)
        )

    def outline(self, words: pa.ListArray) -> dict:
        """Return each text's `length` in shingles and its bitmap sketch (`outline`)."""
        hashes, offsets = hash_shingles(words, self.shingle_words)
        sketches = build_sketches(label_occurrences(hashes, offsets), offsets)
        return {"length": np.diff(offsets), "outline": sketches}

    def are_near(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold.

        A narrow alignment band confirms most near-duplicates. The widest band that could affect
        the result is tried only on texts that have enough shingles in common.
        """
        min_matches = int(self._matches_needed(len(left) + len(right)))
        if min_matches > min(len(left), len(right)):
            return False
        max_band_width = max(len(left), len(right)) - min_matches
        if max_band_width > _NARROW_BAND_WIDTH:
            shingle_sets = (
                label_occurrences(side, np.array([0, len(side)]))
                for side in (left, right)
            )
            if len(np.intersect1d(*shingle_sets, assume_unique=True)) < min_matches:
                return False
            if banded_lcs_length(left, right, _NARROW_BAND_WIDTH) >= min_matches:
                return True
        return banded_lcs_length(left, right, max_band_width) >= min_matches

    def hopeful_pairs(
        self, left: pa.Table, right: pa.Table, max_candidates: int
    ) -> Iterator[tuple]:
        """Pair each left `node` with up to `max_candidates` right nodes, most likely match first.

        Both tables need `length`, `outline` and `component` columns; pairs within a component are
        skipped. Each pair includes a flag for whether its left node has more candidates.
        """
        sketch_table = SketchTable(right["outline"].to_pylist())
        nodes, lengths, components = (
            right[n].to_numpy() for n in ("node", "length", "component")
        )
        for left_row in left.to_pylist():
            total_lengths = lengths + left_row["length"]
            min_differences = np.maximum(
                sketch_table.differences(left_row["outline"]),
                abs(lengths - left_row["length"]),
            )
            slack = (total_lengths - min_differences) / 2 - self._matches_needed(
                total_lengths
            )
            candidates = np.flatnonzero(
                (slack >= 0) & (components != left_row["component"])
            )
            top_candidates = candidates[
                np.lexsort((nodes[candidates], -slack[candidates]))[:max_candidates]
            ]
            for right_node in nodes[top_candidates].tolist():
                yield left_row["node"], right_node, len(candidates) > max_candidates

    def _matches_needed(self, total_length):
        return np.ceil(total_length * self.threshold / (1 + self.threshold) - 1e-9)

    def _bucket(
        self, shingle_ids: np.ndarray, starts: np.ndarray, seed: np.uint64
    ) -> np.ndarray:
        # Pack the position into each rank's low bits so that a text's minimum also gives its argmin.
        ranks = shingle_ids * seed & ~_POSITION_MASK | np.arange(
            len(shingle_ids), dtype=np.uint64
        )
        selected, positions = [], starts
        for _ in range(self.picks):
            min_ranks = np.minimum.reduceat(ranks, starts)
            positions = np.where(
                min_ranks == _SELECTED_SENTINEL,
                positions,
                (min_ranks & _POSITION_MASK).astype(np.int64),
            )
            ranks[positions] = _SELECTED_SENTINEL
            selected.append(positions)
        bucket = np.full(len(starts), seed)
        for positions in np.sort(selected, axis=0):
            bucket = mix64(bucket + shingle_ids[positions])
        return bucket


def label_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with the number of its previous occurrences in the same text."""
    per_text_hashes = hashes + owners(offsets).astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(per_text_hashes, kind="stable")
    sorted_hashes = per_text_hashes[order]
    run_offsets = np.concatenate(
        [[0], np.flatnonzero(sorted_hashes[1:] != sorted_hashes[:-1]) + 1, [len(order)]]
    )
    prior_counts = np.empty(len(order), np.uint64)
    prior_counts[order] = places(run_offsets)
    return mix64(hashes + prior_counts * GOLDEN_GAMMA)


def banded_lcs_length(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Return the longest common subsequence length, exact if within `band` of the diagonal.

    Each row of the alignment table is stored as an integer, with a bit set for each column where
    the score increases (Allison and Dix, 1986). Only the columns within the band are stored.
    """
    prefix_score, window_start, row_bits = 0, 0, 0
    for row_start in range(0, len(left), _ROWS_PER_WINDOW):
        rows = left[row_start : row_start + _ROWS_PER_WINDOW].tolist()
        shift = max(row_start - band, 0) - window_start
        prefix_score += (row_bits & ((1 << shift) - 1)).bit_count()
        window_start = window_start + shift
        row_bits = row_bits >> shift
        match_masks = _build_match_bitmasks(
            rows, right[window_start : row_start + len(rows) + band]
        )
        for value in rows:
            combined_bits = match_masks[value] | row_bits
            row_bits = combined_bits & ~(combined_bits - (row_bits << 1 | 1))
    return prefix_score + row_bits.bit_count()


def _build_match_bitmasks(values: list[int], window: np.ndarray) -> dict[int, int]:
    """Map each value to a bitmask of the positions where it occurs in `window`."""
    bitmasks = {value: bytearray(len(window) // 8 + 1) for value in set(values)}
    for position, value in enumerate(window.tolist()):
        if value in bitmasks:
            bitmasks[value][position // 8] |= 1 << position % 8
    return {value: int.from_bytes(bits, "little") for value, bits in bitmasks.items()}
