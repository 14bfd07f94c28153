"""A linear-chain conditional random field (CRF) for word-level language identification.

A word's emission score for a language is the sum of its hashed feature weights: character n-grams,
prefixes, suffixes and lexicon membership. Transition weights score the language pair of adjacent words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelweave.llm.arrays import (
    TokenizedTexts,
    characters,
    mix64,
    concat_ranges,
    split_words,
    start_offsets,
)

FEATURE_HASH_BITS = 17

# Longer texts are split into linked chains so that inference can be vectorised across all chains in a batch.
CHAIN_WORDS = 256

_NGRAM_LETTERS, _AFFIX_LETTERS = 3, 4
_LEXICON_MIN_COUNT = 5
_HASH_MULTIPLIER = 0x9E3779B1

# Mean number of words before a training sequence switches to another passage.
_SPLICE_WORDS = 8
_EPOCHS, _PENALTY = 20, 1.0

# Each word sums dozens of feature weights but only one transition, so transitions use a higher learning rate.
_STEP_SIZES = 0.1, 0.5


class _NormalisedWords:
    """Distinct words, lowercased and stripped of non-alphabetic characters."""

    def __init__(self, vocabulary: pa.Array):
        chars, word_indices = characters(pc.utf8_lower(vocabulary))
        is_letter = np.strings.isalpha(chars)
        self._letters = chars.view(np.uint32)[is_letter]
        self._owners = word_indices[is_letter]
        self.lengths = np.bincount(self._owners, minlength=len(vocabulary))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        prefix_sums = np.r_[
            np.uint64(0),
            np.cumsum(mix64(concat_ranges(0, self.lengths) << 32 | self._letters)),
        ]
        return np.diff(prefix_sums[np.r_[0, np.cumsum(self.lengths)]])

    def features(self, lexicon_set_ids: np.ndarray) -> _FeatureIndices:
        """Extract hashed features, given an id for the set of lexicons that contain each word."""
        # Concatenate the words, prefixing each with a 0 as a boundary marker.
        sizes = self.lengths + 1
        starts, total = start_offsets(sizes), sizes.sum()
        padded = np.zeros(total + _NGRAM_LETTERS, np.uint32)
        padded[np.arange(len(self._letters)) + self._owners + 1] = self._letters

        by_letter = []
        state = np.ones(total, np.uint32)
        in_word = np.ones(total, bool)
        for offset in range(_NGRAM_LETTERS):
            code_points = padded[offset : offset + total] * in_word
            by_letter.append(state := _update_hash(state, code_points))
            in_word = code_points > 0 if offset else in_word

        by_word = [
            _update_hash(
                np.full(len(sizes), 2, np.uint32), lexicon_set_ids.astype(np.uint32)
            )
        ]
        for seed, boundary, direction in ((3, starts, 1), (4, starts + sizes, -1)):
            state = np.full(len(sizes), seed, np.uint32)
            for offset in range(1, _AFFIX_LETTERS + 1):
                by_word.append(
                    state := _update_hash(
                        state, padded[boundary + direction * np.minimum(offset, sizes)]
                    )
                )
        return _FeatureIndices(
            sizes, list(map(_slot, by_letter)), list(map(_slot, by_word))
        )


@dataclass(frozen=True)
class _FeatureIndices:
    """Weight indices for the character-level and word-level features of distinct words."""

    sizes: np.ndarray
    by_letter: list[np.ndarray]
    by_word: list[np.ndarray]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum one language's feature weights for each word."""
        char_scores = sum(weights.take(indices) for indices in self.by_letter)
        return np.add.reduceat(char_scores, start_offsets(self.sizes)) + sum(
            weights.take(indices) for indices in self.by_word
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Sum the per-word errors by feature index."""
        feature_errors = (
            (self.by_letter, np.repeat(errors, self.sizes)),
            (self.by_word, errors),
        )
        return sum(
            np.bincount(indices, values, 1 << FEATURE_HASH_BITS)
            for group, values in feature_errors
            for indices in group
        )


@dataclass(frozen=True)
class LanguageCRF:
    """Trained CRF parameters, about half a megabyte per language."""

    languages: list[str]
    weights: np.ndarray  # indexed by [language, feature]
    transitions: (
        np.ndarray
    )  # indexed by [current word's language, next word's language]
    lexicon: (
        np.ndarray
    )  # sorted hashes of words that are frequent in at least one language
    listings: (
        np.ndarray
    )  # one-based id of the set of languages in which each lexicon word is frequent

    def label(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        """Return the words that contain a letter and their marginal probabilities for each language."""
        words, normalised_words = _split_alphabetic_words(texts)
        if not self.languages or not len(words.codes):
            return words, np.zeros((len(self.languages), len(words.codes)))
        potentials = self._potentials(self._features(normalised_words))
        return words, text_marginals(
            potentials.take(words.codes, axis=1), words.counts, self.transitions
        )

    @classmethod
    def fit(cls, passages: list[str], passage_languages: list[str]) -> LanguageCRF:
        """Train on monolingual passages, using AdaGrad to maximise the L2-regularised log-likelihood.

        The passages are randomly split and spliced to produce synthetic code-switched sequences
        with a known language label for every word.
        """
        languages, language_ids = np.unique(
            np.array(passage_languages, object), return_inverse=True
        )
        words, normalised_words = _split_alphabetic_words(
            pa.array(passages, pa.string())
        )
        order = _shuffle_word_spans(len(words.codes))
        codes = words.codes[order]
        targets = np.eye(len(languages))[:, language_ids[words.owners[order]]]

        weights = np.zeros((len(languages), 1 << FEATURE_HASH_BITS), np.float32)
        transitions = np.zeros((len(languages),) * 2)
        model = cls(
            languages.tolist(),
            weights,
            transitions,
            *_build_lexicon(normalised_words.hashes()[codes], targets),
        )
        if len(codes):
            model._ascend(model._features(normalised_words), codes, targets)
        return model

    def _ascend(
        self, features: _FeatureIndices, codes: np.ndarray, targets: np.ndarray
    ) -> None:
        lengths = np.diff(np.r_[0 : len(codes) : CHAIN_WORDS, len(codes)])
        successors = np.flatnonzero(np.arange(len(codes)) % CHAIN_WORDS)
        observed_pairs = targets[:, successors - 1] @ targets[:, successors].T
        parameters = self.weights, self.transitions
        accumulators = [np.ones(param.shape) for param in parameters]
        for _ in range(_EPOCHS):
            potentials = self._potentials(features).take(codes, axis=1)
            marginals, expected_pairs = forward_backward(
                potentials, lengths, self.transitions
            )
            errors = (
                np.bincount(codes, row, len(features.sizes))
                for row in targets - marginals
            )
            gradients = (
                np.array([features.gradient(row) for row in errors]),
                observed_pairs - expected_pairs,
            )
            for param, gradient, accumulator, lr in zip(
                parameters, gradients, accumulators, _STEP_SIZES, strict=True
            ):
                gradient -= _PENALTY * param
                accumulator += gradient**2
                param += lr * gradient / np.sqrt(accumulator)

    def _features(self, normalised_words: _NormalisedWords) -> _FeatureIndices:
        lexicon_indices = pc.index_in(
            normalised_words.hashes(), pa.array(self.lexicon)
        ).fill_null(len(self.lexicon))
        return normalised_words.features(
            np.append(self.listings, 0)[lexicon_indices.to_numpy()]
        )

    def _potentials(self, features: _FeatureIndices) -> np.ndarray:
        scores = np.array([features.scores(row) for row in self.weights], np.float64)
        return np.exp(scores - scores.max(axis=0))


def text_marginals(
    potentials: np.ndarray, word_counts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute :func:`forward_backward` marginals over whole texts of ``word_counts`` words, in few sequential steps.

    Texts are split into short chains that exchange forward and backward messages across their boundaries
    until convergence. This takes at most one iteration per chain in a text, and typically two.
    """
    n_chains = -(-word_counts // CHAIN_WORDS)
    chain_indices = concat_ranges(0, n_chains)
    # Chain lengths within a text differ by at most one.
    lengths = (np.repeat(word_counts, n_chains) + chain_indices) // np.repeat(
        n_chains, n_chains
    )
    bounds = start_offsets(lengths)[chain_indices > 0]
    transition_potentials = np.exp(transitions)
    messages = np.ones((2, len(transition_potentials), len(bounds)))
    for _ in range(n_chains.max()):
        forward, backward = messages
        adjusted_potentials = potentials.copy()
        adjusted_potentials[:, bounds] *= forward
        adjusted_potentials[:, bounds - 1] *= backward
        marginals, _ = forward_backward(adjusted_potentials, lengths, transitions)
        messages = np.array(
            [
                transition_potentials.T @ (marginals[:, bounds - 1] / backward),
                transition_potentials @ (marginals[:, bounds] / forward),
            ]
        )
        messages /= messages.sum(axis=1, keepdims=True)
        if np.allclose(messages, (forward, backward), rtol=1e-12, atol=0):
            break
    return marginals


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's label marginals and the expected count of each label transition.

    ``potentials`` has one row per label and one column per word, for concatenated chains of ``lengths``.
    Chains are sorted by descending length, so the active chains at each step always form a prefix.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    starts = start_offsets(lengths)[longest_first]
    indices_by_step = [
        starts[: np.count_nonzero(lengths > step)] + step
        for step in range(lengths.max())
    ]
    transition_potentials = np.exp(transitions)

    forward_messages: list[np.ndarray] = []
    for word_indices in indices_by_step:
        forward = potentials.take(word_indices, axis=1)
        if forward_messages:
            forward *= (
                transition_potentials.T @ forward_messages[-1][:, : len(word_indices)]
            )
        forward_messages.append(forward / forward.sum(axis=0))

    marginals = np.empty_like(potentials)
    pair_sums = np.zeros_like(transition_potentials)
    next_message = np.empty((len(transition_potentials), 0))
    for word_indices, forward in zip(
        reversed(indices_by_step), reversed(forward_messages), strict=True
    ):
        n_active = next_message.shape[1]
        backward = np.ones_like(forward)
        backward[:, :n_active] = transition_potentials @ next_message
        forward /= (forward * backward).sum(axis=0)
        marginals[:, word_indices] = forward * backward
        pair_sums += forward[:, :n_active] @ next_message.T
        next_message = potentials.take(word_indices, axis=1) * backward
        next_message /= next_message.sum(axis=0)
    return marginals, pair_sums * transition_potentials


def _split_alphabetic_words(texts: pa.Array) -> tuple[TokenizedTexts, _NormalisedWords]:
    words = split_words(texts)
    normalised_words = _NormalisedWords(words.vocabulary)
    return words.where(normalised_words.lengths > 0), normalised_words


def _shuffle_word_spans(n_words: int) -> np.ndarray:
    """Return a permutation that shuffles short spans of words, preserving the order within each span."""
    rng = np.random.default_rng(0)
    span_ids = np.cumsum(rng.random(n_words) < 1 / _SPLICE_WORDS)
    return np.argsort(rng.permutation(n_words + 1)[span_ids], kind="stable")


def _build_lexicon(
    hashes: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    counts = np.zeros((len(unique_hashes), len(targets)))
    np.add.at(counts, inverse, targets.T)
    is_frequent = counts >= _LEXICON_MIN_COUNT
    in_lexicon = is_frequent.any(axis=1)
    return (
        unique_hashes[in_lexicon],
        np.unique(is_frequent[in_lexicon], axis=0, return_inverse=True)[1].ravel() + 1,
    )


def _update_hash(state: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return (((state << 21) | (state >> 11)) ^ symbols) * _HASH_MULTIPLIER


def _slot(state: np.ndarray) -> np.ndarray:
    return (state >> (32 - FEATURE_HASH_BITS)).astype(np.intp)
