"""A linear-chain conditional random field (CRF) for word-level language identification.

A word's emission score is the sum of the weights for its prefixes, suffixes, character n-grams and
lexicon matches. Learned transition scores link adjacent words, and forward-backward combines both
into marginals (Lafferty, McCallum and Pereira, 2001). Arrays have one row per language.
"""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skillsift.llm.arrays import (
    GOLDEN_RATIO_64,
    code_points,
    order_by_length_desc,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)

# Feature hash bits per language, reduced if needed to keep all slots within `_ALL_SLOT_BITS`.
_SLOT_BITS = 16
_ALL_SLOT_BITS = 21

_LONGEST_AFFIX = 4
_LONGEST_NGRAM = 3
_MIN_LEXICON_COUNT = 3

_RUNS_PER_CHAIN = 8
_LEARNING_RATE = 0.3
_PENALTY = 1.0

# Approximate mini-batch size, measured in words times languages.
_CELLS_PER_STEP = 1 << 17

# Clip log ratios to limit any one word's influence and keep the recursions numerically stable.
_MAX_EMISSION_SCORE = 30.0

# Parallel arrays of spelling ids and feature slots, with one entry per feature occurrence.
Features = tuple[np.ndarray, np.ndarray]


class TokenBatch(NamedTuple):
    """The words in a text batch that contain a letter, dictionary-encoded as spelling ids.

    `place` is a token's index among all words of its text. A spelling is a word's lowercased
    letters; `letters` holds the concatenated code points of all spellings.
    """

    spelling: np.ndarray
    place: np.ndarray
    per_text: np.ndarray
    letters: np.ndarray
    per_spelling: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenBatch:
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(texts.fill_null(""))
        )
        words = word_lists.flatten().dictionary_encode()
        chars, sizes = code_points(pc.utf8_lower(words.dictionary))
        is_letter = _letter_table()[chars]
        letter_counts = np.diff(sizes_to_offsets(is_letter)[sizes_to_offsets(sizes)])
        spelling_ids = words.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        token_indices = np.flatnonzero((letter_counts > 0)[spelling_ids])
        token_counts = np.diff(np.searchsorted(token_indices, offsets))
        positions = token_indices - np.repeat(offsets[:-1], token_counts)
        return cls(
            spelling_ids[token_indices],
            positions,
            token_counts,
            chars[is_letter],
            letter_counts,
        )

    def spelling_hashes(self) -> np.ndarray:
        terms = mix64(
            concat_ranges(1, self.per_spelling).view(np.uint64) * GOLDEN_RATIO_64
            + self.letters
        )
        return np.diff(
            sizes_to_offsets(terms.view(np.int64))[sizes_to_offsets(self.per_spelling)]
        )


class Lexicons(NamedTuple):
    """Sorted hashes of frequent words, with a mask of the languages in which each is frequent."""

    hashes: np.ndarray
    listed: np.ndarray

    @property
    def slot_bits(self) -> int:
        return min(
            _SLOT_BITS, max(_ALL_SLOT_BITS - self.listed.shape[1].bit_length(), 1)
        )

    @classmethod
    def of(cls, tokens: TokenBatch, labels: np.ndarray, num_languages: int) -> Lexicons:
        hashes, word_ids = np.unique(
            tokens.spelling_hashes()[tokens.spelling], return_inverse=True
        )
        counts = np.zeros((len(hashes), num_languages), np.int32)
        np.add.at(counts, (word_ids, labels), 1)
        is_frequent = counts >= _MIN_LEXICON_COUNT
        return cls(
            hashes[is_frequent.any(axis=1)], is_frequent[is_frequent.any(axis=1)]
        )


class ChainModel(NamedTuple):
    """A fitted CRF: at most about 8 MB of weights, plus the training sample's frequent words."""

    languages: list[str]
    lexicons: Lexicons
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, runs: Sequence[str], run_languages: Sequence[str], iterations: int
    ) -> ChainModel:
        """Train on monolingual runs of words, concatenated into code-switched sequences.

        Maximizes the L2-regularized conditional log likelihood with mini-batch AdaGrad. Training
        takes `iterations` steps, or more if needed to complete one epoch.
        """
        languages = sorted(set(run_languages))
        texts = pa.array(runs, pa.string())
        tokens = TokenBatch.of(texts)
        run_labels = np.unique(np.array(run_languages, object), return_inverse=True)[1]
        lexicons = Lexicons.of(
            tokens, np.repeat(run_labels, tokens.per_text), len(languages)
        )
        num_slots = (1 << lexicons.slot_bits) + len(languages)
        weights = np.zeros((len(languages), num_slots), np.float32)
        transitions = np.zeros((len(languages), len(languages)), np.float32)
        model = cls(languages, lexicons, weights, transitions)
        if len(languages) < 2:
            return model

        num_batches = min(
            math.ceil(len(tokens.spelling) * len(languages) / _CELLS_PER_STEP),
            len(runs),
        )
        squared_grad_sums = [np.ones_like(weights), np.ones_like(transitions)]
        for step in range(max(iterations, num_batches)):
            batch = np.arange(step % num_batches, len(runs), num_batches)
            grads = model._slopes(TokenBatch.of(texts.take(batch)), run_labels[batch])
            for params, grad, squared_grad_sum in zip(
                (weights, transitions), grads, squared_grad_sums
            ):
                grad -= _PENALTY / num_batches * params
                squared_grad_sum += grad**2
                params += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
        return model

    def _slopes(
        self, runs: TokenBatch, run_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a batch's log likelihood gradients for the weights and the transitions."""
        chain_starts = range(0, len(run_labels), _RUNS_PER_CHAIN)
        chains = PackedSequences(np.add.reduceat(runs.per_text, chain_starts))
        spelling_ids = runs.spelling[chains.token]
        num_spellings = len(runs.per_spelling)
        labels = np.repeat(run_labels, runs.per_text)[chains.token]
        one_hot = np.equal.outer(np.arange(len(self.languages)), labels).astype(
            np.float32
        )
        feature_spellings, slots = map(
            np.concatenate, zip(*_extract_features(runs, self.lexicons))
        )
        emissions = _compute_emission_scores(
            self.weights, [(feature_spellings, slots)], num_spellings
        ).take(spelling_ids, axis=1)
        marginals, expected_counts = chains.forward_backward(
            emissions, np.exp(self.transitions), True
        )
        residuals = (
            np.bincount(spelling_ids, row, num_spellings) for row in one_hot - marginals
        )
        weight_grad = [
            np.bincount(slots, row[feature_spellings], self.weights.shape[1])
            for row in residuals
        ]
        observed_counts = (
            one_hot[:, chains.previous] @ one_hot[:, chains.first_step :].T
        )
        return np.array(weight_grad, np.float32), observed_counts - expected_counts

    def marginals(self, tokens: TokenBatch) -> np.ndarray:
        """Return the probability of each language for each token, given the token's full text."""
        chains = PackedSequences(tokens.per_text)
        features = _extract_features(tokens, self.lexicons)
        emissions = _compute_emission_scores(
            self.weights, features, len(tokens.per_spelling)
        )
        emissions = emissions.take(tokens.spelling[chains.token], axis=1)
        packed_marginals, _ = chains.forward_backward(
            emissions, np.exp(self.transitions)
        )
        inverse_order = np.empty_like(chains.token)
        inverse_order[chains.token] = np.arange(len(inverse_order))
        return packed_marginals.take(inverse_order, axis=1)


class PackedSequences:
    """Token sequences packed in time-major order, so one array operation advances all of them."""

    def __init__(self, sizes: np.ndarray):
        order, self._running = order_by_length_desc(sizes)
        self.token = sizes_to_offsets(sizes)[order][
            concat_ranges(0, self._running)
        ] + segment_ids(self._running)
        self.first_step = int(np.count_nonzero(sizes))

    @functools.cached_property
    def previous(self) -> np.ndarray:
        """The column index of the preceding token, for each column after the first time step."""
        return concat_ranges(sizes_to_offsets(self._running)[:-2], self._running[1:])

    def forward_backward(
        self, emissions: np.ndarray, transitions: np.ndarray, with_moves: bool = False
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the token marginals and, if `with_moves`, the expected transition counts."""
        offsets = sizes_to_offsets(self._running).tolist()
        steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, (start, end) in zip(offsets, pairwise(offsets[1:]))
        ]
        ones = np.ones(len(transitions), np.float32)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for prev, curr in steps:
            unnormalized = (transitions.T @ forward[:, prev]) * emissions[:, curr]
            np.divide(unnormalized, ones @ unnormalized, out=forward[:, curr])
        for prev, curr in reversed(steps):
            unnormalized = transitions @ (backward[:, curr] * emissions[:, curr])
            np.divide(unnormalized, ones @ unnormalized, out=backward[:, prev])
        expected_counts = None
        if with_moves:
            alpha = forward[:, self.previous]
            weighted_beta = (backward * emissions)[:, self.first_step :]
            expected_counts = transitions * (
                (alpha / (alpha * (transitions @ weighted_beta)).sum(axis=0))
                @ weighted_beta.T
            )
        forward *= backward
        forward /= forward.sum(axis=0)
        return forward, expected_counts


def _extract_features(tokens: TokenBatch, lexicons: Lexicons) -> Iterator[Features]:
    """Yield hashed prefix, suffix and n-gram features, then one feature per matching lexicon."""
    sizes = tokens.per_spelling
    starts = sizes_to_offsets(tokens.per_spelling)[:-1]
    letter_spellings = segment_ids(sizes)

    def hash_to_slots(hashes: np.ndarray, kind: int) -> np.ndarray:
        return ((hashes + kind) * GOLDEN_RATIO_64 >> 64 - lexicons.slot_bits).view(
            np.int64
        )

    ngrams = np.zeros(len(letter_spellings) + 1, np.uint64)
    for length in range(1, _LONGEST_AFFIX + 1):
        ngrams = (ngrams[:-1] + tokens.letters[length - 1 :]) * GOLDEN_RATIO_64
        spelling_ids = np.flatnonzero(sizes >= length)
        yield spelling_ids, hash_to_slots(ngrams[starts[spelling_ids]], kind=1)
        yield spelling_ids, hash_to_slots(
            ngrams[starts[spelling_ids] + sizes[spelling_ids] - length], kind=2
        )
        if length <= _LONGEST_NGRAM:
            within_word = (
                letter_spellings[: len(ngrams)] == letter_spellings[length - 1 :]
            )
            yield letter_spellings[: len(ngrams)][within_word], hash_to_slots(
                ngrams[within_word], kind=0
            )
    lexicon_indices = pc.index_in(tokens.spelling_hashes(), pa.array(lexicons.hashes))
    matches, language_ids = np.nonzero(
        lexicons.listed[lexicon_indices.drop_null().to_numpy()]
    )
    yield np.flatnonzero(lexicon_indices.is_valid())[matches], (
        1 << lexicons.slot_bits
    ) + language_ids


def _compute_emission_scores(
    weights: np.ndarray, features: Iterable[Features], num_spellings: int
) -> np.ndarray:
    """Compute each spelling's emission score per language, relative to its top-scoring language."""
    scores = np.zeros((len(weights), num_spellings), np.float32)
    for spelling_ids, slots in features:
        for row, language_weights in zip(scores, weights):
            row += np.bincount(
                spelling_ids, language_weights.take(slots), num_spellings
            )
    return np.exp(np.maximum(scores - scores.max(axis=0), -_MAX_EMISSION_SCORE))


@functools.cache
def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
