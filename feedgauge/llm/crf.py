"""A linear-chain conditional random field, vectorised over batches of sequences.

Sequences are concatenated. ``features`` has one row per feature template and one column per token,
and holds row indices into the weight matrix. Label 0 is the start and end state of every sequence.
"""

from dataclasses import dataclass

import numpy as np

from feedgauge.llm.arrays import lengths_to_offsets, concat_ranges

_CHAINS_PER_STEP = 128
_LEARNING_RATE = 0.25
# Longer sequences are decoded as parallel blocks, with scores propagated between blocks.
_BLOCK = 256


@dataclass(frozen=True)
class Crf:
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and label."""
        scores = np.zeros(
            (features.shape[1], len(self.transitions)), self.weights.dtype
        )
        for row in features:
            scores += self.weights.take(row, axis=0)
        return scores

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding."""
        return self.best_labels(self.emissions(features), lengths)

    def best_labels(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Decode from precomputed emission scores. Exact for sequences of any length."""
        n_blocks = -(-lengths // _BLOCK)
        block_offsets = concat_ranges(np.zeros_like(n_blocks), n_blocks) * _BLOCK
        sizes = np.minimum(np.repeat(lengths, n_blocks) - block_offsets, _BLOCK)
        starts = lengths_to_offsets(sizes)[:-1]
        is_split = np.repeat(n_blocks > 1, n_blocks)
        block_scores = self._crossings(emissions, starts[is_split], sizes[is_split])
        prev_labels = np.zeros(len(sizes), np.int64)
        prev_labels[is_split] = self._preceding_labels(
            block_scores, n_blocks[n_blocks > 1]
        )

        # Constrain each block to end with the label that the next block is conditioned on.
        emissions = emissions.copy()
        is_continuation = block_offsets > 0
        is_allowed = (
            np.arange(len(self.transitions)) == prev_labels[is_continuation, None]
        )
        emissions[starts[is_continuation] - 1] = np.where(is_allowed, 0, -np.inf)
        return self._block_labels(emissions, sizes, prev_labels)

    def _crossings(
        self, emissions: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the best path scores, indexed by block, preceding label and final label."""
        order = np.argsort(-sizes, kind="stable")
        emissions = emissions.take(concat_ranges(starts, sizes), axis=0)
        scores = np.repeat(self.transitions[:, :, None], len(sizes), axis=2)
        for position, tokens in enumerate(_token_indices_by_step(sizes)):
            active_scores = scores[:, :, : len(tokens)]
            if position:
                active_scores[:] = (
                    active_scores[:, :, None] + self.transitions[:, :, None]
                ).max(axis=1)
            active_scores += emissions.take(tokens, axis=0).T
        return scores.transpose(2, 0, 1)[np.argsort(order)]

    def _preceding_labels(
        self, block_scores: np.ndarray, n_blocks: np.ndarray
    ) -> np.ndarray:
        """Run block-level Viterbi to find the label preceding each block on the best path."""
        steps = _token_indices_by_step(n_blocks)
        best_scores = block_scores[:, 0].astype(np.float64)
        backpointers = np.zeros(block_scores.shape[:2], np.int64)
        for blocks in steps[1:]:
            scores = best_scores[blocks - 1, :, None] + block_scores[blocks]
            best_scores[blocks], backpointers[blocks] = scores.max(
                axis=1
            ), scores.argmax(axis=1)

        last_labels = (best_scores + self.transitions[:, 0]).argmax(axis=1)
        prev_labels = np.zeros(len(block_scores), np.int64)
        for blocks in steps[:0:-1]:
            prev_labels[blocks] = last_labels[blocks - 1] = backpointers[
                blocks, last_labels[blocks]
            ]
        return prev_labels

    def _block_labels(
        self, emissions: np.ndarray, sizes: np.ndarray, prev_labels: np.ndarray
    ) -> np.ndarray:
        """Run Viterbi within each block given its preceding label, vectorised across blocks."""
        steps = _token_indices_by_step(sizes)
        best_scores = []
        for tokens in steps:
            if best_scores:
                scores = (
                    best_scores[-1][:, None, : len(tokens)]
                    + self.transitions[:, :, None]
                )
                best_scores.append(scores.max(axis=0))
            else:
                sorted_prev_labels = prev_labels[np.argsort(-sizes, kind="stable")]
                best_scores.append(self.transitions.T.take(sorted_prev_labels, axis=1))
            best_scores[-1] += emissions.take(tokens, axis=0).T

        labels = np.zeros(len(emissions), np.int8)
        next_labels = np.zeros(len(sizes), np.int64)
        for tokens, step_scores in zip(steps[::-1], best_scores[::-1], strict=True):
            transition_scores = self.transitions.T.take(
                next_labels[: len(tokens)], axis=0
            )
            labels[tokens] = next_labels[: len(tokens)] = (
                transition_scores + step_scores.T
            ).argmax(axis=1)
        return labels

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute per-token label marginals and expected transition counts by forward-backward."""
        emissions = self.emissions(features)
        steps = _token_indices_by_step(lengths)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = np.empty_like(exp_emissions)
        backward = np.tile(exp_transitions[:, 0], (len(exp_emissions), 1))
        for position, tokens in enumerate(steps):
            forward_message = (
                forward[tokens - 1] @ exp_transitions
                if position
                else exp_transitions[0]
            )
            forward[tokens] = _normalise_rows(forward_message * exp_emissions[tokens])

        counts = np.zeros_like(exp_transitions)
        for tokens in steps[:0:-1]:
            backward_message = _normalise_rows(exp_emissions[tokens] * backward[tokens])
            backward[tokens - 1] = backward_message @ exp_transitions.T
            total = (forward[tokens - 1] * backward[tokens - 1]).sum(
                axis=1, keepdims=True
            )
            counts += exp_transitions * (
                (forward[tokens - 1] / total).T @ backward_message
            )
        marginals = _normalise_rows(forward * backward)
        offsets = lengths_to_offsets(lengths)
        counts[0] += marginals[offsets[:-1]].sum(axis=0)
        counts[:, 0] += marginals[offsets[1:] - 1].sum(axis=0)
        return marginals, counts


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    n_epochs: int = 5,
) -> Crf:
    """Fit a CRF by maximum likelihood using AdaGrad. ``shape`` is ``(n_features, n_labels)``."""
    model = Crf(np.zeros(shape), np.zeros((shape[1], shape[1])))
    params = (model.weights, model.transitions)
    accumulators = [np.ones_like(param) for param in params]
    starts = lengths_to_offsets(lengths)[:-1]
    rng = np.random.default_rng(0)
    for _ in range(n_epochs):
        order = rng.permutation(len(lengths))
        for batch_start in range(0, len(order), _CHAINS_PER_STEP):
            batch = order[batch_start : batch_start + _CHAINS_PER_STEP]
            tokens = concat_ranges(starts[batch], lengths[batch])
            gradients = _compute_gradients(
                model, features[:, tokens], lengths[batch], labels[tokens]
            )
            for param, accumulator, gradient in zip(
                params, accumulators, gradients, strict=True
            ):
                accumulator += gradient**2
                param -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return Crf(*(param.astype(np.float32) for param in params))


def _compute_gradients(
    model: Crf, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return the feature and transition gradients as expected minus observed counts."""
    errors, transition_gradients = model.expectations(features, lengths)
    errors[np.arange(len(labels)), labels] -= 1
    padded_labels = np.insert(labels, lengths_to_offsets(lengths), 0)
    np.subtract.at(transition_gradients, (padded_labels[:-1], padded_labels[1:]), 1)
    weight_gradients = [
        np.bincount(features.ravel(), np.tile(error, len(features)), len(model.weights))
        for error in errors.T
    ]
    return np.array(weight_gradients).T, transition_gradients


def _token_indices_by_step(lengths: np.ndarray) -> list[np.ndarray]:
    """Return token indices per time step, longest sequence first so active ones form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        starts[:batch_size] + position
        for position, batch_size in enumerate(batch_sizes)
    ]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
