"""Weighted automaton with failure arcs for the subset of an n-gram model reachable from one block of texts.

The construction follows Allauzen et al., "Generalized Algorithms for Constructing Statistical Language
Models" (2003). Each state is a history seen in training, and each arc consumes a token seen after it. Any other
token follows the failure arc to the history one token shorter, and eventually to the root, which accepts any token.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dugout.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    hash_strings,
    splitmix64,
    number,
)

ROOT, END = 0, 1

# Words never contain whitespace, so this end-of-text token cannot collide with one.
_END_TOKEN = "\n"

_LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting counts to probabilities that sum to one in every state.

    The root adds ``pseudo_count`` to each known token and to a single out-of-vocabulary class. A history seen ``c``
    times interpolates its counts with the lower-order distribution, as in Witten-Bell smoothing. That distribution
    has a weight of ``novelty * c ** growth`` counts, a power law similar to that of vocabulary growth (Heaps' law).
    """

    pseudo_count: float = 0.1
    novelty: float = 10.0
    growth: float = 0.8


class NgramTrie:
    """Trie of the distinct n-grams in a batch of texts. Node 0 is the root (the empty n-gram).

    A token's id is its unigram node id. ``stream`` starts with an end token marking the start of the first text,
    followed by each text's lowercased words and an end token. An end token can only be first or last in an n-gram.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = TokenizedTexts(pc.ascii_lower(texts))
        word_ids, vocabulary = number(
            pa.concat_arrays([pa.array([_END_TOKEN], words.values.type), words.values])
        )
        self.order = order
        self.lengths = words.counts + 1
        self.stream = np.insert(word_ids[1:] + END, sizes_to_offsets(words.counts), END)

        # Per node: a hash key that is stable across blocks, the last token, the prefix node (last token removed)
        # and the suffix node (first token removed).
        self.key = np.concatenate([np.zeros(1, np.uint64), hash_strings(vocabulary)])
        self.token = np.arange(len(self.key))
        self.prefix = self.suffix = np.full(len(self.key), ROOT)
        # Per n-gram length: the range of node ids, and the node ending at each stream position (ROOT if none).
        self.levels = [slice(END, len(self.key))]
        self.ending = [self.stream]
        for length in range(2, order + 1):
            self._add_level(length)

    def _add_level(self, length: int) -> None:
        prev_ending = self.ending[-1]
        num_nodes = len(self.key)
        positions = 1 + np.flatnonzero(
            (prev_ending[:-1] != ROOT) & ((self.stream[:-1] != END) | (length == 2))
        )
        pairs, inverse = np.unique(
            prev_ending[positions - 1] * num_nodes + self.stream[positions],
            return_inverse=True,
        )
        prefix, token = np.divmod(pairs, num_nodes)
        suffix = np.empty(len(pairs), np.int64)
        ending = np.full(len(self.stream), ROOT)
        suffix[inverse], ending[positions] = prev_ending[positions], num_nodes + inverse

        self.key = np.concatenate(
            [self.key, splitmix64(splitmix64(self.key[prefix]) + self.key[token])]
        )
        self.token = np.concatenate([self.token, token])
        self.prefix = np.concatenate([self.prefix, prefix])
        self.suffix = np.concatenate([self.suffix, suffix])
        self.levels.append(slice(num_nodes, len(self.key)))
        self.ending.append(ending)

    def count(self, text_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each non-root node in the texts selected by ``text_mask``."""
        token_mask = np.repeat(text_mask, self.lengths)
        return sum(
            np.bincount(ending[1:][token_mask], minlength=len(self.key))
            for ending in self.ending
        )[1:]

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values, aligned with ``stream``, for each text."""
        return np.add.reduceat(token_values[1:], sizes_to_offsets(self.lengths)[:-1])


class BackoffAutomaton:
    """Backoff automaton over an ``NgramTrie``, with log10 weights derived from counts in the full training corpus."""

    def __init__(
        self,
        trie: NgramTrie,
        counts: np.ndarray,
        tokens: int,
        types: int,
        smoothing: Smoothing,
    ):
        nodes = np.arange(len(trie.key))
        self.seen = counts > 0
        prior = smoothing.novelty * np.maximum(counts, 1) ** smoothing.growth
        probability = (counts + smoothing.pseudo_count) / (
            tokens + smoothing.pseudo_count * (types + 1)
        )
        # Consuming a node's last token transitions to the node's longest suffix that is a state.
        target = np.full(len(nodes), ROOT)
        for length, level in enumerate(trie.levels, 1):
            history = trie.prefix[level]
            suffix = trie.suffix[level]
            is_state = self.seen[level] & (length < trie.order)
            if length > 1:
                probability[level] = (
                    counts[level] + prior[history] * probability[suffix]
                )
                probability[level] /= counts[history] + prior[history]
                is_state &= trie.token[level] != END
            target[level] = np.where(is_state, nodes[level], target[suffix])

        self._order, self._size = trie.order, len(nodes)
        self._failure_target = trie.suffix
        self._failure_weight = np.log10(prior / (counts + prior))
        # Nodes are ordered by (prefix, token), so the arcs are already sorted by (state, label).
        is_arc = self.seen | (trie.prefix == ROOT)
        self._arcs = trie.prefix[is_arc] * self._size + trie.token[is_arc]
        self._arc_target = target[is_arc]
        self._arc_weight = np.log10(probability[is_arc])

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one token. Return the next states and the summed weights of the arcs taken."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arc_keys = states[pending] * self._size + tokens[pending]
            arc_indices = np.searchsorted(self._arcs, arc_keys, side="right") - 1
            has_arc = self._arcs[arc_indices] == arc_keys
            weights[pending] += np.where(
                has_arc,
                self._arc_weight[arc_indices],
                self._failure_weight[states[pending]],
            )
            states[pending] = np.where(
                has_arc,
                self._arc_target[arc_indices],
                self._failure_target[states[pending]],
            )
            pending = pending[~has_arc]
        return states, weights

    def read_at_root(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unigram log10 probability of each token."""
        return self._arc_weight[tokens]

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in the stream, given the preceding tokens.

        The stream is split into lanes that are scored in lockstep. A state depends only on the last ``order - 1``
        tokens, so starting each lane from the root that many tokens early gives the same state as a sequential scan.
        """
        lane_starts = np.arange(0, len(stream), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT)
        weights = []
        for offset in range(1 - self._order, _LANE_TOKENS):
            states, step_weights = self.step(
                states, stream.take(lane_starts + offset, mode="clip")
            )
            weights.append(step_weights)
        return np.stack(weights[self._order - 1 :], axis=1).ravel()[: len(stream)]
