"""Linear-chain conditional random field (CRF) for labelling a batch of words within a task."""

from collections.abc import Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewatch.llm.batches import TokenizedTexts, offsets

_HASH_BITS = 18
_NGRAM_CHARS = 3
_AFFIX_CHARS = 4
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’…"
# Clip log-odds so that no single word rules out a language, which would underflow the sum-product.
_MIN_LOG_ODDS = -25.0


def weight_count(num_languages: int) -> int:
    """Return the weight count per language: hashed n-grams and affixes, lexicons, transitions."""
    return 2**_HASH_BITS + 2 * num_languages


def normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words.cast(pa.string()), _PUNCTUATION))


class LinearChainBatch:
    """A batch of word sequences with their CRF `marginals`, indexed by language and word.

    A word without letters has no features, so its language is inferred from its neighbours.
    """

    def __init__(
        self, texts: pa.Array, weights: np.ndarray, lexicons: Sequence[pa.Array]
    ):
        self.words = TokenizedTexts(texts)
        has_letter = pc.match_substring_regex(self.words.vocabulary, r"\pL")
        self.has_letter = has_letter.to_numpy(zero_copy_only=False)[self.words.codes]
        self._owners, self._features = _features(
            self.words.vocabulary, has_letter, lexicons
        )
        scores = np.array(
            [
                np.bincount(self._owners, row[self._features], len(has_letter))
                for row in weights
            ],
            np.float32,
        )
        odds = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_ODDS))
        self._odds = odds.take(self.words.codes, axis=1)
        self._transitions = np.exp(weights[:, -len(weights) :])
        self._is_bound = np.zeros(len(self.words.codes) + 1, bool)
        self._is_bound[self.words.bounds] = True
        self._forward = (
            _forward_messages(self._odds, self._transitions, self._is_bound[1:])
            * self._odds
        )
        backward = _forward_messages(
            self._odds[:, ::-1], self._transitions.T, self._is_bound[-2::-1]
        )
        self._backward = backward[:, ::-1]
        self.marginals = self._forward * self._backward
        self.marginals /= self.marginals.sum(axis=0)

    def gradient(self, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient for `labels`: observed minus expected counts."""
        num_languages = len(self.marginals)
        one_hot = (labels == np.arange(num_languages)[:, None]).astype(np.float32)
        word_errors = (
            np.bincount(self.words.codes, errors) for errors in one_hot - self.marginals
        )
        grad = np.array(
            [
                np.bincount(
                    self._features, e[self._owners], weight_count(num_languages)
                )
                for e in word_errors
            ]
        )
        next_idx = np.flatnonzero(~self._is_bound[:-1])
        forward = self._forward[:, next_idx - 1]
        backward = (self._odds * self._backward)[:, next_idx]
        backward /= ((self._transitions.T @ forward) * backward).sum(axis=0)
        expected = self._transitions * (forward @ backward.T)
        grad[:, -num_languages:] = (
            one_hot[:, next_idx - 1] @ one_hot[:, next_idx].T - expected
        )
        return grad


def _features(
    vocabulary: pa.Array, has_letter: pa.Array, lexicons: Sequence[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word codes and feature indices.

    Words are padded with a space at each end, so affixes can be hashed as n-grams too.
    """
    codes = pc.indices_nonzero(has_letter).to_numpy().astype(np.int64)
    words = normalize_words(vocabulary.filter(has_letter))
    lengths = pc.utf8_length(words).to_numpy() + 2
    padded_text = (
        " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " " * (_AFFIX_CHARS + 1)
    )
    characters = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    bounds = offsets(lengths)
    code_by_position = np.repeat(codes, lengths)
    hashes = np.ones(bounds[-1], np.uint32)
    is_valid_start = np.ones(bounds[-1], bool)
    word_codes, features = [], []
    for n in range(1, _AFFIX_CHARS + 2):
        hashes = (
            hashes ^ (hashes >> 15) ^ characters[n - 1 :][: len(hashes)]
        ) * 0x9E3779B1
        starts = is_valid_start
        if n > _NGRAM_CHARS:
            starts = np.concatenate(
                [bounds[:-1][lengths >= n], bounds[1:][lengths > n] - n]
            )
        word_codes.append(code_by_position[starts])
        features.append(hashes[starts] >> (32 - _HASH_BITS))
        is_valid_start[bounds[1:] - min(n, _NGRAM_CHARS)] = False
    for language, lexicon in enumerate(lexicons):
        word_codes.append(
            codes[pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)]
        )
        features.append(np.full(len(word_codes[-1]), 2**_HASH_BITS + language))
    return np.concatenate(word_codes), np.concatenate(features, dtype=np.int64)


def _forward_messages(
    odds: np.ndarray, transitions: np.ndarray, is_chain_end: np.ndarray
) -> np.ndarray:
    """Compute each word's forward message from the earlier words in its chain, up to scale.

    To vectorize, n words are split into about sqrt(n) chunks that advance in lockstep. A first pass
    computes each chunk's matrix product, which gives the exact message into the next chunk.
    """
    num_languages, num_words = odds.shape
    chunk_size = isqrt(num_words) + 1
    padding = chunk_size * chunk_size - num_words
    padded = np.pad(odds, [(0, 0), (0, padding)], constant_values=1)
    step_odds = np.ascontiguousarray(
        padded.reshape(num_languages, chunk_size, chunk_size).transpose(2, 0, 1)
    )
    resets = np.pad(is_chain_end, (0, padding)).reshape(chunk_size, chunk_size).T

    def advance(state: np.ndarray, step: int) -> np.ndarray:
        weighted = state * step_odds[step]
        reset_idx = np.flatnonzero(resets[step])
        next_state = transitions.T @ weighted
        next_state[:, :, reset_idx] = weighted[:, :, reset_idx].sum(
            axis=1, keepdims=True
        )
        return next_state / next_state.sum(axis=(0, 1))

    chunk_products = np.eye(num_languages, dtype=np.float32)[:, :, None]
    for step in range(chunk_size):
        chunk_products = advance(chunk_products, step)
    state = np.ones((1, num_languages, chunk_size), np.float32)
    for chunk in range(chunk_size - 1):
        outgoing = state[0, :, chunk] @ chunk_products[:, :, chunk]
        state[0, :, chunk + 1] = outgoing / outgoing.sum()
    messages = np.empty_like(step_odds)
    for step in range(chunk_size):
        messages[step], state = state[0], advance(state, step)
    return messages.transpose(1, 2, 0).reshape(num_languages, -1)[:, :num_words]
