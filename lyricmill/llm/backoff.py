"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen et al. 2003).

Each state is a history seen in training. Its arcs are the words that followed that history, and
its failure arc backs off to the history without its first word. Smoothing uses a Dirichlet prior
(MacKay and Peto 1995), so each state's probabilities sum to one:

    P(w | h) = (c(h w) + m(h) P(w | shorter h)) / (c(h) + m(h)),    m(h) = prior * sqrt(c(h))

The prior mass grows with the count, mirroring the growth in the number of distinct next words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lyricmill.llm.blocks import begins_run

_ROOT = 0
_LANE_TOKENS = 128
_NODES_PER_CHUNK = 2**16


class NgramTree(NamedTuple):
    """A trie of the distinct n-grams in some texts. Node 0 is the root; node `1 + w` is word `w`.

    The end token also precedes each text, serving as its initial history.

    Attributes:
        arcs: `parent * words + word` for each node; ascending, so nodes are ordered by length.
        suffixes: for each node, the node of the same n-gram without its first word.
        counts: for each node, its number of occurrences in the training texts.
        levels: the first node of each n-gram length from 1, followed by the total node count.
    """

    words: int
    end: int
    arcs: np.ndarray
    suffixes: np.ndarray
    counts: np.ndarray
    levels: list[int]

    @classmethod
    def of(cls, tokens: np.ndarray, train_mask: np.ndarray, order: int) -> NgramTree:
        """Build the trie from texts of dense word IDs, each terminated by the end token."""
        vocab_size = int(tokens.max()) + 1
        end_token = int(tokens[-1])
        arcs = [np.arange(-1, vocab_size)]
        suffixes = [np.zeros(vocab_size + 1, np.int32)]
        nodes, levels = tokens + 1, [1, vocab_size + 1]
        counts = [
            np.bincount(nodes[train_mask], minlength=vocab_size + 1).astype(np.int32)
        ]
        has_history = np.ones(len(tokens), bool)
        for _ in range(1, order):
            positions = np.flatnonzero(has_history).astype(np.int32)
            arc_keys = (
                nodes[positions - 1].astype(np.int64) * vocab_size + tokens[positions]
            )
            positions = positions[np.argsort(arc_keys)]
            arc_keys.sort()
            is_first = begins_run(arc_keys)
            ngram_ids = np.cumsum(is_first, dtype=np.int32) - 1
            arcs.append(arc_keys[is_first])
            suffixes.append(nodes[positions[is_first]])
            level_counts = np.bincount(
                ngram_ids[train_mask[positions]], minlength=len(arcs[-1])
            )
            counts.append(level_counts.astype(np.int32))
            nodes[positions] = levels[-1] + ngram_ids
            levels.append(levels[-1] + len(arcs[-1]))
            has_history = np.roll(has_history & (tokens != end_token), 1)
        return cls(
            vocab_size,
            end_token,
            *map(np.concatenate, (arcs, suffixes, counts)),
            levels,
        )

    def longer_ngrams(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield chunks of (nodes, parents, last words) for n-grams with n >= 2, shortest first."""
        for level_start, level_end in zip(self.levels[1:], self.levels[2:]):
            for start in range(level_start, level_end, _NODES_PER_CHUNK):
                nodes = slice(start, min(start + _NODES_PER_CHUNK, level_end))
                yield nodes, *np.divmod(self.arcs[nodes], self.words)


@dataclass(frozen=True)
class BackoffAutomaton:
    """The model states and arcs reachable from a set of texts. Weights are log10 probabilities.

    Attributes:
        labels: `state * words + word` for each arc, ascending.
        targets, weights: the target state and weight of each arc.
        failures, failure_weights: the backoff state and backoff weight of each state.
    """

    words: int
    order: int
    labels: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def build(
        cls,
        tree: NgramTree,
        counts: np.ndarray,
        unigram_probs: np.ndarray,
        prior: float,
    ) -> BackoffAutomaton:
        """Build the automaton from a trie and its nodes' `counts` in the full training corpus."""
        # The highest-order n-grams are never histories, so they are not states.
        backoff_probs = prior / (np.sqrt(counts[: tree.levels[-2]]) + prior)
        probs = np.ones(len(counts))
        probs[1 : tree.words + 1] = unigram_probs
        # A history is at most `order - 1` words long and never crosses a text boundary.
        targets = np.arange(len(counts), dtype=np.int32)
        targets[tree.levels[-2] :] = tree.suffixes[tree.levels[-2] :]
        for nodes, parents, words in tree.longer_ngrams():
            suffixes = tree.suffixes[nodes]
            mle_probs = counts[nodes] / np.maximum(counts[parents], 1)
            probs[nodes] = mle_probs + backoff_probs[parents] * (
                probs[suffixes] - mle_probs
            )
            targets[nodes] = np.where(
                words == tree.end, targets[suffixes], targets[nodes]
            )

        has_arc = counts > 0
        has_arc[1 : tree.words + 1] = True
        has_arc[_ROOT] = False
        weights = np.log10(probs, out=probs)
        arcs = tree.arcs[has_arc], targets[has_arc], weights[has_arc]
        return cls(
            tree.words,
            len(tree.levels) - 1,
            *arcs,
            tree.suffixes,
            np.log10(backoff_probs),
        )

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, backing off as needed. Return the new states and weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_keys = states[pending] * self.words + words[pending]
            # Searching for sorted keys has much better memory locality.
            sort_order = np.argsort(arc_keys)
            pending = pending[sort_order]
            arc_keys = arc_keys[sort_order]
            arcs = np.minimum(
                np.searchsorted(self.labels, arc_keys), len(self.labels) - 1
            )
            is_match = self.labels[arcs] == arc_keys
            matched = pending[is_match]
            arcs = arcs[is_match]
            pending = pending[~is_match]
            weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failures[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each token in a left-to-right pass over concatenated texts.

        The tokens are split into lanes that are vectorized and advance in lockstep. Each lane first
        consumes the preceding `order - 1` tokens to reach the same state as a sequential pass.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT, np.int64)
        weights = np.empty((len(lane_starts), _LANE_TOKENS))
        for offset in range(1 - self.order, min(_LANE_TOKENS, len(tokens))):
            states, step_weights = self.step(
                states, tokens.take(lane_starts + offset, mode="wrap")
            )
            if offset >= 0:
                weights[:, offset] = step_weights
        return weights.ravel()[: len(tokens)]
