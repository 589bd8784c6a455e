"""Extract n-grams from a block of texts and build a weighted backoff automaton from them."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from playstrata.llm.hashing import hash_pairs, hash_words

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = b""
ROOT_STATE = 0

# A block's tokens are split into lanes of this length, which are processed in lockstep.
LANE_TOKENS = 256


class Smoothing(NamedTuple):
    """Parameters for Witten-Bell-style interpolation over additively smoothed unigrams.

    Given a history ``h`` seen ``c`` times, a token has probability
    ``(count(h, token) + s * p) / (c + s)``, where ``p`` is its lower-order probability. Standard
    Witten-Bell sets ``s`` to the number of distinct tokens following ``h``; here it is the power
    law ``novelty * c ** growth``. This exceeds ``c`` for rare histories, which therefore rely
    mostly on the lower-order estimate.
    """

    pseudo_count: float = 0.1
    novelty: float = 10.0
    growth: float = 0.75


class Ngrams(NamedTuple):
    """The distinct n-grams of one order, sorted by ``history`` and then by ``token``.

    ``history`` and ``shorter`` are the indices of each n-gram's prefix and suffix among the
    (n-1)-grams. ``count`` is the number of occurrences in the block's training texts.
    """

    hash: np.ndarray
    count: np.ndarray
    history: np.ndarray
    shorter: np.ndarray
    token: np.ndarray


class Block:
    """Texts concatenated into one array of ids, ``tokens``, with distinct ``ngrams`` of each order.

    The end token of one text also marks the start of the next, and an extra one starts the array.
    N-grams never cross this boundary, so they and their ids are independent of text order.
    """

    def __init__(self, texts: Iterable[bytes], is_training: np.ndarray, order: int):
        hashed_texts = [
            hash_words([*text.lower().split(), END_TOKEN]) for text in texts
        ]
        self.lengths = np.array([len(text) for text in hashed_texts])
        train_mask = np.append(False, is_training.repeat(self.lengths))
        vocab, self.tokens = np.unique_inverse(
            np.concatenate([hash_words([END_TOKEN]), *hashed_texts])
        )
        self.end = self.tokens[0]

        vocab_size = len(vocab)
        root_ids = np.zeros(vocab_size, np.int32)
        counts = np.bincount(self.tokens[train_mask], minlength=vocab_size)
        self.ngrams = [
            Ngrams(
                vocab, counts, root_ids, root_ids, np.arange(vocab_size, dtype=np.int32)
            )
        ]
        # Track the id of the n-gram ending at each position, and which positions can be extended.
        id_by_position = self.tokens.copy()
        extendable = np.arange(len(self.tokens) - 1)
        for _ in range(1, order):
            positions = extendable + 1
            keys, ngram_ids = np.unique_inverse(
                id_by_position[extendable] * vocab_size + self.tokens[positions]
            )
            history, token = np.int32(np.divmod(keys, vocab_size))
            suffix_ids = np.empty(len(keys), np.int32)
            suffix_ids[ngram_ids] = id_by_position[positions]
            hashes = hash_pairs(self.ngrams[-1].hash[history], vocab[token])
            counts = np.bincount(ngram_ids[train_mask[positions]], minlength=len(keys))
            self.ngrams.append(Ngrams(hashes, counts, history, suffix_ids, token))
            id_by_position[positions] = ngram_ids
            extendable = positions[self.tokens[positions] != self.end]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values[1:], self.lengths.cumsum() - self.lengths)


class Automaton:
    """The subset of the corpus-wide backoff automaton that is reachable from one block.

    Each state is a history, and the root is the empty history. Each n-gram seen in training is an
    arc from its history, weighted by its smoothed log10 probability. Every non-root state has a
    failure arc to its next shorter history, weighted by the probability mass reserved for unseen
    tokens. The root has an arc for every token, so backoff always terminates.

    ``counts`` are the corpus-wide training counts of ``block.ngrams``.
    """

    def __init__(
        self,
        block: Block,
        counts: Sequence[np.ndarray],
        train_tokens: int,
        distinct_tokens: int,
        smoothing: Smoothing,
    ):
        self._order = len(counts)
        self._size = len(counts[0])
        self._end = block.end
        # State ids are assigned by history length: the root, then unigrams, bigrams and so on.
        state_offsets = np.cumsum([ROOT_STATE, 1, *map(len, counts)])
        start_state = state_offsets[1] + block.end if self._order > 1 else ROOT_STATE

        total = train_tokens + smoothing.pseudo_count * (distinct_tokens + 1)
        probability = (counts[0] + smoothing.pseudo_count) / total
        self.root_weight = np.log10(probability)
        arcs, failure_arcs = [], [([ROOT_STATE], [0.0])]
        for history_len, (ngrams, count) in enumerate(zip(block.ngrams, counts)):
            if history_len:
                history_count = counts[history_len - 1]
                backoff_mass = (
                    smoothing.novelty * np.maximum(history_count, 1) ** smoothing.growth
                )
                prior_count = backoff_mass[ngrams.history] * probability[ngrams.shorter]
                probability = (count + prior_count) / (history_count + backoff_mass)[
                    ngrams.history
                ]
                backoff_state = (
                    state_offsets[history_len - 1]
                    + block.ngrams[history_len - 1].shorter
                )
                failure_arcs.append(
                    (
                        backoff_state.astype(np.int32),
                        np.log10(backoff_mass / (history_count + backoff_mass)),
                    )
                )
            if history_len + 1 < self._order:
                target = state_offsets[history_len + 1] + np.arange(len(count))
            else:
                target = state_offsets[history_len] + ngrams.shorter
            target = np.where(ngrams.token == block.end, start_state, target).astype(
                np.int32
            )
            key = (
                state_offsets[history_len] + ngrams.history
            ) * self._size + ngrams.token
            has_arc = (count > 0) | (history_len == 0)
            arcs.append((key[has_arc], target[has_arc], np.log10(probability[has_arc])))
        self._arc_key, self._arc_target, self._arc_weight = map(
            np.concatenate, zip(*arcs)
        )
        self._failure_target, self._failure_weight = map(
            np.concatenate, zip(*failure_arcs)
        )

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Compute each token's log10 probability in a single left-to-right pass.

        A state depends only on the last ``order - 1`` tokens. Each lane starts at the root with
        that many tokens of overlap, so it reaches the correct state before its own tokens begin.
        """
        overlap = self._order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % LANE_TOKENS), constant_values=self._end
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + LANE_TOKENS)[
            ::LANE_TOKENS
        ]
        states = np.full(len(lanes), ROOT_STATE)
        weights = np.array([self.advance(states, column) for column in lanes.T])
        return weights[overlap:].T.ravel()[: len(tokens)]

    def advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by its token in place, and return the summed arc weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            state = states[pending]
            key = state * self._size + tokens[pending]
            arc = self._arc_key.searchsorted(key, side="right") - 1
            found = self._arc_key[arc] == key
            weights[pending] += np.where(
                found, self._arc_weight[arc], self._failure_weight[state]
            )
            states[pending] = np.where(
                found, self._arc_target[arc], self._failure_target[state]
            )
            pending = pending[~found]
        return weights
