"""A weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003) for scoring one block of text.

Each n-gram is a state, and the root represents the empty context. An arc consumes a token and is weighted by its
smoothed log-probability. A state with no arc for a token follows its failure arc, which drops the oldest word of the
context and applies the backoff weight. The root has an arc for every token, including the unknown token.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillbook.llm.backoff.grams import Tokens
from tillbook.llm.backoff.training import Smoothing

ROOT = 0
"""The empty-context state, also the label of the unknown token. Every other label is its word's unigram state."""

_LANES = 4096


@dataclass(frozen=True)
class Automaton:
    """A backoff automaton stored as arrays indexed by n-gram.

    `arcs` holds `source * num_states + label` for each n-gram in `arc_grams`.
    """

    arcs: pd.Index
    arc_grams: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray
    order: int

    @classmethod
    def compile(
        cls, ngrams: np.ndarray, tokens: Tokens, denominator: int, smoothing: Smoothing
    ) -> tuple["Automaton", np.ndarray]:
        """Build the automaton for the n-grams in `tokens` and return it with the tokens encoded as labels.

        `ngrams` has four rows: keys, counts, and the summed count and number of each n-gram's outgoing arcs in the
        full model. Keys are opaque hashes, so an n-gram's context and suffix are recovered from one of its occurrences.
        """
        key_index = pd.Index(ngrams[0])
        num_states = ngrams.shape[1] + 1
        counts = np.append(0.0, ngrams[1])
        backoffs = np.append(
            1.0, 1 - (ngrams[2] - smoothing.discount * ngrams[3]) / ngrams[1]
        )
        probs = (counts + 1) / denominator
        targets = np.arange(num_states, dtype=np.int32)
        failures = np.zeros(num_states, np.int32)
        arcs = [np.zeros(0, np.int64)]
        arc_grams = [np.zeros(0, np.int64)]

        labels = (key_index.get_indexer(tokens.keys) + 1).astype(np.int32)
        ends = np.flatnonzero(labels).astype(np.int32)
        keys = tokens.keys[ends]
        prev_states = labels[ends]
        for length in range(2, smoothing.order + 1):
            ends, keys, context_idx = tokens.longer(ends, keys)
            states = (key_index.get_indexer(keys) + 1).astype(np.int32)
            positions = np.full(num_states, -1, np.int32)
            positions[states] = np.arange(len(states), dtype=np.int32)
            new_ids = np.flatnonzero(positions[1:] >= 0) + 1
            source = prev_states[context_idx[positions[new_ids]]]
            suffix = prev_states[context_idx[positions[new_ids]] + 1]
            probs[new_ids] = (counts[new_ids] - smoothing.discount) / counts[
                source
            ] + backoffs[source] * probs[suffix]
            failures[new_ids] = suffix
            if length == smoothing.order:
                targets[new_ids] = suffix
            arcs.append(
                source.astype(np.int64) * num_states + labels[ends[positions[new_ids]]]
            )
            arc_grams.append(new_ids)
            ends = ends[states > 0]
            keys = keys[states > 0]
            prev_states = states[states > 0]
        arc_lookup = pd.Index(np.concatenate(arcs)), np.concatenate(arc_grams)
        return (
            cls(
                *arc_lookup,
                np.log10(probs),
                targets,
                failures,
                np.log10(backoffs),
                smoothing.order
            ),
            labels,
        )

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state and return the next states and log10 probabilities."""
        states, matched_ngrams, weights = (
            states.copy(),
            labels.copy(),
            np.zeros(len(states)),
        )
        pending = np.flatnonzero(states != ROOT)
        while len(pending):
            arc_idx = self.arcs.get_indexer(
                states[pending].astype(np.int64) * len(self.targets) + labels[pending]
            )
            matched_ngrams[pending[arc_idx >= 0]] = self.arc_grams[
                arc_idx[arc_idx >= 0]
            ]
            unmatched = pending[arc_idx < 0]
            weights[unmatched] += self.failure_weights[states[unmatched]]
            states[unmatched] = self.failures[states[unmatched]]
            pending = unmatched[states[unmatched] != ROOT]
        return self.targets[matched_ngrams], weights + self.weights[matched_ngrams]

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each label given the preceding labels.

        The labels are split into lanes for vectorized traversal. A state depends only on the last `order - 1` labels,
        so warming up each lane on that overlap gives the same states as a single sequential pass.
        """
        overlap = self.order - 1
        lane_length = -(-len(labels) // _LANES)
        padded = np.pad(labels, (overlap, lane_length))
        lane_starts = np.arange(0, len(labels), lane_length)
        states = np.full(len(lane_starts), ROOT, np.int32)
        weights = np.zeros((overlap + lane_length, len(lane_starts)))
        for position in range(overlap + lane_length):
            states, weights[position] = self.step(
                states, padded[lane_starts + position]
            )
        return weights[overlap:].T.ravel()[: len(labels)]
