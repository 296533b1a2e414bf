"""A pair of interpolated byte-level Kneser-Ney models of words, one per class.

Both models use the same pooled counts and discounts, and differ in their share of each count. An
n-gram uses its observed class shares only if it is more associated with the second class than
chance explains. A rare n-gram inherits the shares of its context, so both models give it the same
probability and the class with more training text has no advantage.

An n-gram is packed into an integer, one byte per symbol, with the last symbol in the lowest byte.
Words are padded and terminated with spaces.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from botwatch.llm.batches import lengths_to_offsets, offsets_to_parent_indices

ORDER = 7
_DISCOUNT = 0.75

# Classes differ in languages and topics by chance. An n-gram is a marker of the second class only
# if its odds of being in that class are this many times the corpus-wide odds.
_MARKED_ODDS = 3

# Prior odds that an n-gram's class shares follow its context, the whole corpus, or its own counts.
_PRIOR_ODDS = (300, 30, 1)

_BLOCK_CONTEXTS = 16_384


class NgramLevel(NamedTuple):
    """The sorted n-grams and contexts of one order, with a column of natural logs per class."""

    grams: np.ndarray
    log_probabilities: np.ndarray
    contexts: np.ndarray
    log_backoffs: np.ndarray


def extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and word terminator, and the index of its word."""
    word_indices = offsets_to_parent_indices(
        lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    )
    padding = b" " * ORDER
    padded = np.frombuffer(
        padding[1:] + padding.join(words.cast(pa.binary()).to_pylist()) + padding,
        np.uint8,
    )
    starts = np.arange(len(word_indices)) + (ORDER - 1) * word_indices
    grams = np.zeros(len(word_indices), np.int64)
    for position in range(ORDER):
        grams = grams << 8 | padded[starts + position]
    return grams, word_indices


def ngram_suffix(grams: np.ndarray, order: int) -> np.ndarray:
    """Return the last `order` symbols of each n-gram."""
    return grams & (1 << 8 * order) - 1


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the rows of `values` for each key."""
    distinct_keys, groups = np.unique(keys, return_inverse=True)
    sums = [np.bincount(groups, column, len(distinct_keys)) for column in values.T]
    return distinct_keys, np.stack(sums, axis=1).astype(float)


def estimate(
    orders: np.ndarray, grams: np.ndarray, counts: np.ndarray
) -> list[NgramLevel]:
    """Estimate the levels, from order 1 up, given mixed-order n-grams and per-class counts."""
    tables = [(np.zeros(0, np.int64), np.zeros((0, 3)))]
    for order in range(ORDER, 0, -1):
        tables.append(
            _count_ngrams_for_order(order, orders == order, grams, counts, *tables[-1])
        )

    levels = []
    for _ in range(ORDER):
        levels.append(_build_level(*tables.pop(), levels))
    return levels


def log_probabilities(levels: list[NgramLevel], grams: np.ndarray) -> np.ndarray:
    """Return the per-class log probability of each n-gram's last symbol given its context."""
    return _score_with_backoff(levels, grams, np.full(2, -np.log(256)))


def to_log_ratio_levels(levels: list[NgramLevel]) -> list[NgramLevel]:
    """Reduce each level to a single log-ratio column: second class minus first."""

    def log_ratio(log_values: np.ndarray) -> np.ndarray:
        return np.diff(log_values).astype(np.float32)

    return [
        NgramLevel(grams, log_ratio(log_probs), contexts, log_ratio(log_backoffs))
        for grams, log_probs, contexts, log_backoffs in levels
    ]


def log_ratios(ratio_levels: list[NgramLevel], grams: np.ndarray) -> np.ndarray:
    """Return each n-gram's log-likelihood ratio of the second class to the first."""
    return _score_with_backoff(ratio_levels, grams, np.zeros(1))[:, 0]


def _score_with_backoff(
    levels: list[NgramLevel], grams: np.ndarray, unseen_score: np.ndarray
) -> np.ndarray:
    if not levels:
        return np.tile(unseen_score, (len(grams), 1))
    level = levels[-1]
    grams = ngram_suffix(grams, len(levels))
    result, seen = _lookup(level.grams, level.log_probabilities, grams)
    backoffs, _ = _lookup(level.contexts, level.log_backoffs, grams[~seen] >> 8)
    result[~seen] = backoffs + _score_with_backoff(
        levels[:-1], grams[~seen], unseen_score
    )
    return result


def _count_ngrams_for_order(
    order: int,
    order_mask: np.ndarray,
    grams: np.ndarray,
    counts: np.ndarray,
    higher_order_grams: np.ndarray,
    higher_order_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of one order with their per-class counts and a third, pooled count.

    The pooled count includes a continuation count of one for each higher-order n-gram.
    """
    keys = np.concatenate([grams[order_mask], ngram_suffix(higher_order_grams, order)])
    keys.sort()
    keys = keys[np.diff(keys, prepend=-1) != 0]
    direct_indices = np.searchsorted(keys, grams[order_mask])
    suffix_indices = np.searchsorted(keys, ngram_suffix(higher_order_grams, order))
    level_counts = np.zeros((len(keys), 3))
    for column in range(2):
        np.add.at(
            level_counts[:, column], direct_indices, counts[:, column][order_mask]
        )
        level_counts[:, 2] += level_counts[:, column]
        np.add.at(
            level_counts[:, column], suffix_indices, higher_order_counts[:, column]
        )
    np.add.at(level_counts[:, 2], suffix_indices, 1.0)
    return keys, level_counts


def _build_level(
    grams: np.ndarray, level_counts: np.ndarray, lower_levels: list[NgramLevel]
) -> NgramLevel:
    counts = level_counts[:, :2]
    pooled = level_counts[:, 2:]
    offsets = np.append(np.flatnonzero(np.diff(grams >> 8, prepend=-1)), len(grams))
    contexts = grams[offsets[:-1]] >> 8
    corpus_shares = _normalize(counts.sum(axis=0) + 1)
    gram_shares = np.empty((len(grams), 2))
    expected, totals, log_gains = (np.zeros((len(contexts), 2)) for _ in range(3))
    for block, rows, context_indices in _iter_context_blocks(offsets):
        context_shares = _estimate_class_shares(
            _sum_by_group(context_indices, counts[rows]), corpus_shares, corpus_shares
        )[context_indices]
        gram_shares[rows] = _estimate_class_shares(
            counts[rows], context_shares, corpus_shares
        )
        expected[block] = _sum_by_group(context_indices, pooled[rows] * context_shares)
        totals[block] = _sum_by_group(context_indices, pooled[rows] * gram_shares[rows])

    def apply_gains(rows: slice) -> np.ndarray:
        row_log_gains, _ = _lookup(
            contexts, log_gains, ngram_suffix(grams[rows], len(lower_levels))
        )
        return gram_shares[rows] * np.exp(row_log_gains)

    # Propagate a marker n-gram's gain to the n-grams that precede it. Otherwise it would take
    # probability mass from neutral words with the same prefix, making them count against the class.
    for _ in lower_levels:
        np.log(np.divide(totals, expected, out=log_gains), out=log_gains)
        for block, rows, context_indices in _iter_context_blocks(offsets):
            totals[block] = _sum_by_group(
                context_indices, pooled[rows] * apply_gains(rows)
            )

    # Reuse the buffers in place: each block only overwrites values that no later block reads.
    log_probs, log_backoffs = gram_shares, expected
    for block, rows, context_indices in _iter_context_blocks(offsets):
        shares = apply_gains(rows)
        backoff_mass = _sum_by_group(context_indices, _DISCOUNT * shares)
        backoff_counts = backoff_mass[context_indices] * np.exp(
            log_probabilities(lower_levels, grams[rows])
        )
        discounted_counts = (pooled[rows] - _DISCOUNT) * shares
        log_probs[rows] = np.log(
            (discounted_counts + backoff_counts) / totals[block][context_indices]
        )
        log_backoffs[block] = np.log(backoff_mass / totals[block])
    return NgramLevel(grams, log_probs, contexts, log_backoffs)


def _iter_context_blocks(
    offsets: np.ndarray,
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield (context slice, n-gram slice, context index per n-gram) in blocks to bound memory."""
    for start in range(0, len(offsets) - 1, _BLOCK_CONTEXTS):
        bounds = offsets[start : start + _BLOCK_CONTEXTS + 1]
        yield slice(start, start + _BLOCK_CONTEXTS), slice(
            bounds[0], bounds[-1]
        ), offsets_to_parent_indices(bounds)


def _sum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(groups, column) for column in values.T])


def _estimate_class_shares(
    counts: np.ndarray, context_shares: np.ndarray, corpus_shares: np.ndarray
) -> np.ndarray:
    """Estimate each count's class shares as a posterior-weighted average of three hypotheses.

    These are the context's shares, the corpus-wide shares, and the n-gram's observed shares.
    """
    observed_shares = _normalize(counts + context_shares)
    threshold = _normalize(corpus_shares * [1, _MARKED_ODDS])
    is_marker = observed_shares[:, 1:] > threshold[1]
    hypotheses = (
        context_shares,
        np.where(is_marker, threshold, observed_shares),
        observed_shares,
    )
    log_likelihoods = np.column_stack(
        [(counts * np.log(shares)).sum(axis=1) for shares in hypotheses]
    )
    log_likelihoods[~is_marker[:, 0], 2] = -np.inf
    posterior = _normalize(
        np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        * _PRIOR_ODDS
    )
    return (
        posterior[:, :1] * context_shares
        + posterior[:, 1:2] * corpus_shares
        + posterior[:, 2:] * observed_shares
    )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _lookup(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the values for the `wanted` keys (zero if missing) and a mask of those found."""
    indices = np.searchsorted(keys, wanted)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == wanted[found]
    result = np.zeros((len(wanted), values.shape[1]))
    result[found] = values[indices[found]]
    return result, found
