"""A smoothed n-gram model as a weighted automaton with failure arcs, for one block of texts.

A block is a stream of token IDs. ``END_TOKEN`` starts the block and terminates each text, so it
also serves as the initial history for every text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from pingtally.llm.text import extend_hash
from pingtally.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

END_TOKEN = 0
_ROOT, _START = 0, 1 + END_TOKEN
_LANE_TOKENS = 256


class NGrams(NamedTuple):
    """The distinct n-grams of one length in a block.

    ``prefix`` and ``suffix`` are indices into the (n-1)-grams, ``token`` is the last token, and
    ``seen`` is the occurrence count in the block's training texts.
    """

    key: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    token: np.ndarray
    seen: np.ndarray


def build_block_ngrams(
    stream: np.ndarray, training_mask: np.ndarray, token_keys: np.ndarray, order: int
) -> list[NGrams]:
    """Build the n-grams of each length up to ``order``, without crossing text boundaries."""
    tokens = np.arange(len(token_keys), dtype=np.int32)
    counts = np.bincount(stream[training_mask], minlength=len(tokens))
    levels = [
        NGrams(token_keys, np.zeros_like(tokens), np.zeros_like(tokens), tokens, counts)
    ]
    ngram_ids = stream
    positions = np.arange(1, len(stream))
    while len(levels) < order and len(positions):
        codes, pairs = pd.factorize(
            ngram_ids[positions - 1].astype(np.int64) << 32 | stream[positions]
        )
        prefix = (pairs >> 32).astype(np.int32)
        token = pairs.astype(np.int32)
        suffix = np.empty_like(prefix)
        suffix[codes] = ngram_ids[positions]
        counts = np.bincount(codes[training_mask[positions]], minlength=len(pairs))
        key = extend_hash(levels[-1].key[prefix], token_keys[token])
        levels.append(NGrams(key, prefix, suffix, token, counts))
        ngram_ids = np.zeros_like(stream)
        ngram_ids[positions] = codes
        positions = positions[stream[positions] != END_TOKEN] + 1
    return levels


class BackoffAutomaton:
    """A backoff automaton with one state per history and one arc per training n-gram.

    With a Dirichlet prior of strength a, P(w | h) = (c(hw) + a P(w | h')) / (c(h) + a), where h' is
    h without its first token. That is the weight of the arc if c(hw) > 0. Otherwise the failure arc
    to h', of weight a / (c(h) + a), gives the same value. The root has an arc for every token.
    """

    def __init__(
        self,
        levels: list[NGrams],
        counts: list[np.ndarray],
        unigram_probs: np.ndarray,
        alpha: float,
    ):
        state_offsets = np.cumsum([0, 1, *(len(level.key) for level in levels[:-1])])
        arcs, targets, weights = [], [], []
        fallbacks = [np.array([_ROOT])]
        fallback_weights = [np.zeros(1)]
        probability = unigram_probs
        for length, (level, count) in enumerate(zip(levels, counts), start=1):
            if length > 1:
                history_count = counts[length - 2][level.prefix]
                probability = (count + alpha * probability[level.suffix]) / (
                    history_count + alpha
                )
            target = state_offsets[length - 1] + level.suffix
            if length < len(levels):
                fallbacks.append(target)
                fallback_weights.append(np.log10(alpha / (count + alpha)))
                target = state_offsets[length] + np.arange(len(count))
            if length > 1:
                target = np.where(level.token == END_TOKEN, _START, target)
            has_arc = (count > 0) | (length == 1)
            source = state_offsets[length - 1] + level.prefix[has_arc].astype(np.int64)
            arcs.append(source << 32 | level.token[has_arc])
            targets.append(target[has_arc])
            weights.append(np.log10(probability[has_arc]))
        self.memory = len(levels) - 1
        self.arcs = pd.Index(np.concatenate(arcs))
        self.targets = np.concatenate(targets)
        self.weights = np.concatenate(weights)
        self.fallbacks = np.concatenate(fallbacks)
        self.fallback_weights = np.concatenate(fallback_weights)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, and return the next states and summed log10 arc weights."""
        states, log_probs = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc = self.arcs.get_indexer(states[pending] << 32 | tokens[pending])
            matched = pending[arc >= 0]
            pending = pending[arc < 0]
            arc = arc[arc >= 0]
            log_probs[matched] += self.weights[arc]
            states[matched] = self.targets[arc]
            log_probs[pending] += self.fallback_weights[states[pending]]
            states[pending] = self.fallbacks[states[pending]]
        return states, log_probs

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The stream is split into lanes for vectorized scoring. A state depends only on the last
        ``memory`` tokens, so starting each lane that many tokens early reproduces the final state
        of the previous lane.
        """
        lane_starts = np.arange(0, len(stream), _LANE_TOKENS)
        padded = np.pad(stream, (self.memory, _LANE_TOKENS), constant_values=END_TOKEN)
        states = np.full(len(lane_starts), _ROOT, np.int64)
        log_probs = np.empty((self.memory + _LANE_TOKENS, len(lane_starts)))
        for position in range(len(log_probs)):
            states, log_probs[position] = self.step(
                states, padded[lane_starts + position]
            )
        return log_probs[self.memory :].T.ravel()[: len(stream)]
