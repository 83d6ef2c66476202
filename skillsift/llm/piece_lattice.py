"""Segment words into vocabulary pieces using an Aho-Corasick automaton and a single Viterbi pass.

At each character, the automaton's output links list the pieces that end there, and each one relaxes
the best score so far. For a unigram model the scores are the pieces' log probabilities.

A BPE model has ranks instead, but its encoding is the unique path on which every pair of adjacent
pieces, encoded in isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing
BPE tokenization", 2023). The same pass therefore finds it exactly by forbidding other transitions.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from skillsift.llm.arrays import GOLDEN_RATIO_64, order_by_length_desc, sizes_to_offsets

_CODE_POINT_BITS = 21
_MEMO_BITS = 21

# With fewer words than this remaining, vectorized steps are slower than a scalar loop.
_SMALL_BATCH_WORDS = 48

# Penalty for an unknown character in a unigram model, relative to the least likely piece.
_UNKNOWN_PENALTY = 10.0


class AhoCorasickAutomaton:
    """An Aho-Corasick automaton over vocabulary pieces, vectorized across words.

    `output` maps each state to the longest piece that ends there, and `shorter` maps each piece to
    the longest piece that is a proper suffix of it. Both use -1 for none.
    """

    def __init__(self, pieces: Sequence[str]):
        prefixes = sorted(
            {p[:end] for p in pieces for end in range(len(p) + 1)}, key=len
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        parents = np.array([state_by_prefix[prefix[:-1]] for prefix in prefixes[1:]])
        code_points = np.array([ord(prefix[-1]) for prefix in prefixes[1:]])
        self._edges = pd.Index(parents << _CODE_POINT_BITS | code_points)
        self._failure = np.zeros(len(prefixes), np.int64)
        self.output = np.full(len(prefixes), -1)
        terminal_states = np.array([state_by_prefix[piece] for piece in pieces])
        self.output[terminal_states] = np.arange(len(pieces))
        level_offsets = sizes_to_offsets(
            np.bincount([len(prefix) for prefix in prefixes])
        )
        for start, end in pairwise(level_offsets[2:]):
            level = slice(start, end)
            edges = slice(start - 1, end - 1)
            self._failure[level] = self.step(
                self._failure[parents[edges]], code_points[edges]
            )
            inherited = self.output[self._failure[level]]
            self.output[level] = np.where(
                self.output[level] < 0, inherited, self.output[level]
            )
        self.shorter = self.output[self._failure[terminal_states]]

    def step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each state by one code point, following failure links on a mismatch."""
        next_states = np.zeros_like(states)
        pending = np.arange(len(states))
        while len(pending):
            targets = (
                self._edges.get_indexer(
                    states << _CODE_POINT_BITS | code_points[pending]
                )
                + 1
            )
            next_states[pending] = targets
            retry = np.flatnonzero((targets == 0) & (states > 0))
            pending = pending[retry]
            states = self._failure[states[retry]]
        return next_states

    def walk(self, state: int, code_points: list[int]) -> Iterator[int]:
        """Yield the `output` after each code point of a single word, starting from `state`."""
        edges, failure, output = self._plain_tables
        for code_point in code_points:
            while (
                not (next_state := edges.get(state << _CODE_POINT_BITS | code_point, 0))
                and state
            ):
                state = failure[state]
            yield output[state := next_state]

    @functools.cached_property
    def _plain_tables(self) -> tuple[dict[int, int], list[int], list[int]]:
        edges = {edge: state for state, edge in enumerate(self._edges.tolist(), 1)}
        return edges, self._failure.tolist(), self.output.tolist()


class Lattice:
    """Finds the best segmentation of words. Piece ids are indices, and `unknown` is the next id."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], is_bpe: bool):
        self.unknown = len(pieces)
        self._automaton = AhoCorasickAutomaton(pieces)
        self._merges = _BpeMergeChecker(pieces, scores) if is_bpe else None
        self._sizes = np.array([*map(len, pieces), 1])
        self._scores = np.array([*scores, min(scores) - _UNKNOWN_PENALTY])
        self._known_points = np.array(
            [ord(piece) for piece in pieces if len(piece) == 1]
        )

    def best_paths(self, code_points: np.ndarray, word_sizes: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each code point of the concatenated words, or -1."""
        order, active_counts = order_by_length_desc(word_sizes)
        starts = sizes_to_offsets(word_sizes)[order]
        # Each word has one more node than code points, and its start node has a score of 0.
        start_nodes = starts + order
        best_scores = np.full(len(code_points) + len(word_sizes), -np.inf)
        last_pieces = np.full(len(best_scores), self.unknown)
        best_scores[start_nodes] = 0
        is_unknown = ~np.isin(code_points, self._known_points, kind="table")
        states = np.zeros(len(word_sizes), np.int64)
        batch_sizes = active_counts[active_counts >= _SMALL_BATCH_WORDS].tolist()
        for step, count in enumerate(batch_sizes):
            pos = starts[:count] + step
            nodes = start_nodes[:count] + step + 1
            unknown_nodes = nodes[is_unknown[pos]]
            best_scores[unknown_nodes] = (
                best_scores[unknown_nodes - 1] + self._scores[self.unknown]
            )
            states = self._automaton.step(states[:count], code_points[pos])
            self._relax(best_scores, last_pieces, nodes, self._automaton.output[states])
        for rank, size in enumerate(word_sizes[order[:_SMALL_BATCH_WORDS]].tolist()):
            if size > len(batch_sizes):
                suffix = slice(starts[rank] + len(batch_sizes), starts[rank] + size)
                word_nodes = slice(start_nodes[rank], start_nodes[rank] + size + 1)
                outputs = self._automaton.walk(
                    int(states[rank]), code_points[suffix].tolist()
                )
                self._finish(
                    best_scores[word_nodes],
                    last_pieces[word_nodes],
                    outputs,
                    is_unknown[suffix].tolist(),
                )

        path_pieces = np.full(len(code_points), -1)
        word_ids = np.flatnonzero(word_sizes)
        offsets = sizes_to_offsets(word_sizes)
        ends = offsets[word_ids + 1]
        while len(word_ids) >= _SMALL_BATCH_WORDS:
            path_pieces[ends - 1] = piece = last_pieces[ends + word_ids]
            ends = ends - self._sizes[piece]
            unfinished = ends > offsets[word_ids]
            word_ids = word_ids[unfinished]
            ends = ends[unfinished]
        piece_sizes = self._plain_tables[0]
        for word_id, start, pos in zip(
            word_ids.tolist(), offsets[word_ids].tolist(), ends.tolist()
        ):
            while pos > start:
                path_pieces[pos - 1] = piece = last_pieces[pos + word_id]
                pos -= piece_sizes[piece]
        return path_pieces

    @functools.cached_property
    def _plain_tables(self) -> tuple[list[int], list[float], list[int]]:
        return (
            self._sizes.tolist(),
            self._scores.tolist(),
            self._automaton.shorter.tolist(),
        )

    def _finish(
        self,
        best_scores: np.ndarray,
        last_pieces: np.ndarray,
        outputs: Iterator[int],
        is_unknown: list[bool],
    ) -> None:
        """Finish the Viterbi pass for one long word, using the scalar equivalent of `_relax`."""
        (sizes, scores, output_links), merges = self._plain_tables, self._merges
        score_view = memoryview(best_scores)
        piece_view = memoryview(last_pieces)
        first_node = len(best_scores) - len(is_unknown)
        for node, (piece, is_unknown_char) in enumerate(
            zip(outputs, is_unknown), first_node
        ):
            if is_unknown_char:
                score_view[node] = score_view[node - 1] + scores[self.unknown]
            while piece >= 0:
                source = node - sizes[piece]
                score = score_view[source] + scores[piece]
                if score > score_view[node] and (
                    not merges or merges.allows(piece_view[source], piece)
                ):
                    score_view[node], piece_view[node] = score, piece
                    if merges:
                        break
                piece = output_links[piece]

    def _relax(
        self,
        best_scores: np.ndarray,
        last_pieces: np.ndarray,
        nodes: np.ndarray,
        piece_ids: np.ndarray,
    ) -> None:
        """Relax each node with every piece that ends there, longest first so that it wins ties."""
        while len(active := np.flatnonzero(piece_ids >= 0)):
            nodes = nodes[active]
            piece_ids = piece_ids[active]
            sources = nodes - self._sizes[piece_ids]
            scores = best_scores[sources] + self._scores[piece_ids]
            improved = scores > best_scores[nodes]
            if self._merges:
                improved &= self._merges.allow(last_pieces[sources], piece_ids)
            best_scores[nodes[improved]], last_pieces[nodes[improved]] = (
                scores[improved],
                piece_ids[improved],
            )
            piece_ids = self._automaton.shorter[piece_ids]
            if self._merges:
                # BPE allows only one transition into a node, so skip the shorter pieces.
                piece_ids[improved] = -1


class _BpeMergeChecker:
    """Checks which pieces of a BPE model may be adjacent, using a fixed-size cache."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]):
        self._pieces = [*pieces, ""]
        self._score = dict(zip(pieces, scores, strict=True))
        self._pairs = np.full(1 << _MEMO_BITS, -1)
        self.allows = functools.lru_cache(1 << 17)(self._stay_apart)

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_ids = left * len(self._pieces) + right
        # A cache entry packs the pair id with its result in the lowest bit.
        entries = self._pairs[self._slots(pair_ids)]
        cache_misses = np.flatnonzero(entries >> 1 != pair_ids)
        if len(cache_misses):
            uncached_ids, inverse = np.unique(
                pair_ids[cache_misses], return_inverse=True
            )
            results = [
                self._stay_apart(*divmod(pair_id, len(self._pieces)))
                for pair_id in uncached_ids.tolist()
            ]
            self._pairs[self._slots(uncached_ids)] = new_entries = (
                uncached_ids << 1 | results
            )
            entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    @staticmethod
    def _slots(pair_ids: np.ndarray) -> np.ndarray:
        return (pair_ids.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _MEMO_BITS).view(
            np.int64
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE-encoding the concatenation of two pieces yields the same two pieces."""
        expected = [
            piece for piece in (self._pieces[left], self._pieces[right]) if piece
        ]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            scores = [self._score.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == expected
