"""Suffix automaton of a sample, and greedy longest-match parsing of other texts against it."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# The byte that pads a lane past the end of its text. No sample or text contains it.
PADDING = 0

_WARMUP_LENGTH = 48


@dataclass(frozen=True)
class SuffixAutomaton:
    """Transitions from `sources` to `targets` on `symbols`; paths from state 0 are substrings."""

    sample_length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        """Build in linear time, with under 2 states and 3 edges per byte (Blumer et al., 1985)."""
        edges = [{}]
        suffix_links = [-1]
        depths = [0]
        last = 0

        def add_state(out_edges: dict, suffix_link: int, depth: int) -> int:
            edges.append(out_edges)
            suffix_links.append(suffix_link)
            depths.append(depth)
            return len(edges) - 1

        for symbol in sample:
            state, last = last, add_state({}, 0, depths[last] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = edges[state][symbol]
            if depths[target] > depths[state] + 1:
                clone = add_state(
                    dict(edges[target]), suffix_links[target], depths[state] + 1
                )
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and edges[state][symbol] == target:
                    edges[state][symbol] = clone
                    state = suffix_links[state]
        triples = [
            (state, *edge)
            for state, out_edges in enumerate(edges)
            for edge in out_edges.items()
        ]
        return cls(len(sample), *np.array(triples, np.int32).reshape(-1, 3).T)

    def count_phrases(
        self, lanes: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the longest matches that start in each lane (column) of a byte matrix.

        A lane flagged in `is_continuation` resumes the previous lane's last phrase, so the counts
        match a single parse of the whole text. A byte missing from the sample is its own phrase.

        All lanes advance in lockstep. Greedy parses synchronize quickly, so a warm-up over the end
        of the previous lane nearly always predicts the start state. The few mispredicted lanes
        are reparsed sequentially.
        """
        _, predicted_states = self._parse(
            lanes[-_WARMUP_LENGTH:], np.zeros(len(is_continuation), np.int32)
        )
        start_states = np.roll(predicted_states, 1) * is_continuation
        phrase_counts, end_states = self._parse(lanes, start_states)
        for lane in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                lane < len(start_states)
                and is_continuation[lane]
                and start_states[lane] != end_states[lane - 1]
            ):
                start_states[lane] = end_states[lane - 1]
                phrase_counts[lane], end_states[lane] = self._parse_one(
                    lanes[:, lane], start_states.item(lane)
                )
                lane += 1
        return phrase_counts

    def _parse(
        self, lanes: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        byte_to_column, transitions = self._moves
        phrase_counts = np.zeros(len(states), transitions.dtype)
        for symbols in lanes:
            transition = transitions.take(states + byte_to_column.take(symbols))
            phrase_counts += transition & 1
            states = transition >> 1
        return phrase_counts, states

    def _parse_one(self, symbols: np.ndarray, state: int) -> tuple[int, int]:
        (byte_to_column, transitions), phrase_count = self._moves, 0
        for column in byte_to_column.take(symbols).tolist():
            state, starts_phrase = divmod(transitions.item(state + column), 2)
            phrase_count += starts_phrase
        return phrase_count, state

    @cached_property
    def _moves(self) -> tuple[np.ndarray, np.ndarray]:
        """The byte-to-column lookup and a flattened transition table with one row per state.

        Each entry packs the next state's row offset with a low bit that flags a new phrase.
        Column 0 is for unknown bytes and column 1 for padding.
        """
        alphabet = np.unique(self.symbols)
        width = len(alphabet) + 2
        n_states = int(self.targets.max(initial=0)) + 1
        dtype = np.int32 if 2 * n_states * width < 2**31 else np.int64
        byte_to_column = np.zeros(256, dtype)
        byte_to_column[PADDING], byte_to_column[alphabet] = 1, np.arange(2, width)
        encoded_targets = 2 * width * self.targets.astype(dtype)
        from_root = self.sources == 0
        restart_row = np.ones(width, dtype)
        restart_row[byte_to_column[self.symbols[from_root]]] += encoded_targets[
            from_root
        ]
        restart_row[byte_to_column[PADDING]] = 0
        transitions = np.tile(restart_row, (n_states, 1))
        transitions[
            self.sources[~from_root], byte_to_column[self.symbols[~from_root]]
        ] = encoded_targets[~from_root]
        return byte_to_column, transitions.ravel()
