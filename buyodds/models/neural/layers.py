"""Forward and backward passes of the network layers, run within a task on one mini-batch."""

from collections.abc import Callable

import numpy as np

from buyodds.models.logistic import sigmoid

Weights = dict[str, np.ndarray]

_BATCH_NORM_EPSILON = 1e-3
_BATCH_NORM_MOMENTUM = 0.7


class GradientTape:
    """Applies a sequence of layers to one batch. Passing ``rng`` enables training mode and a single backward pass."""

    def __init__(self, weights: Weights, rng: np.random.Generator | None = None):
        self.weights = weights
        self.rng = rng
        self._steps: list[Callable] = []
        self._gradients: dict[str, tuple] = {}

    def gradients(self, grad: np.ndarray) -> dict[str, tuple]:
        """Backpropagate the loss gradient at the final output and return ``(indices, gradient)`` for each tensor."""
        while self._steps:
            grad = self._steps.pop()(grad)
        return self._gradients

    def _record(self, backward: Callable) -> None:
        """Record a backward step in training mode only, as its reference cycle keeps the batch's arrays in memory."""
        if self.rng is not None:
            self._steps.append(backward)

    def dense(self, x: np.ndarray, layer_num: int) -> np.ndarray:
        """Apply a fully connected layer. If it is the first layer, its input gradient is unused and is skipped."""
        kernel = self.weights[f"dense{layer_num}"]
        is_first = not self._steps

        def backward(grad):
            self._gradients[f"dense{layer_num}"] = ..., x.T @ grad
            self._gradients[f"bias{layer_num}"] = ..., grad.sum(axis=0, keepdims=True)
            return None if is_first else grad @ kernel.T

        self._record(backward)
        return x @ kernel + self.weights[f"bias{layer_num}"]

    def relu(self, x: np.ndarray) -> np.ndarray:
        """Apply the ReLU activation."""
        self._record(lambda grad: grad * (x > 0))
        return np.maximum(x, 0)

    def sigmoid(self, x: np.ndarray) -> np.ndarray:
        """Apply the sigmoid activation."""
        y = sigmoid(x)
        self._record(lambda grad: grad * y * (1 - y))
        return y

    def dropout(self, x: np.ndarray, rate: float) -> np.ndarray:
        """Apply inverted dropout in training mode: zero a random fraction of the units and scale up the rest."""
        if self.rng is None or not rate:
            return x
        mask = (self.rng.random(x.shape) >= rate).astype(x.dtype) / (1 - rate)
        self._record(lambda grad: grad * mask)
        return x * mask

    def beside(self, x: np.ndarray, extra_inputs: np.ndarray) -> np.ndarray:
        """Concatenate additional input columns to ``x``."""
        self._record(lambda grad: grad[:, : x.shape[1]])
        return np.hstack([x, extra_inputs])

    def batch_norm(self, x: np.ndarray) -> np.ndarray:
        """Apply batch normalisation.

        Training uses the batch statistics and updates the running statistics; inference uses the running statistics.
        """
        weights = self.weights
        mean = weights["norm_mean"]
        variance = weights["norm_variance"]
        if self.rng is not None:
            mean, variance = x.mean(axis=0), x.var(axis=0)
            weights["norm_mean"] += (1 - _BATCH_NORM_MOMENTUM) * (
                mean - weights["norm_mean"]
            )
            weights["norm_variance"] += (1 - _BATCH_NORM_MOMENTUM) * (
                variance - weights["norm_variance"]
            )
        std = np.sqrt(variance + _BATCH_NORM_EPSILON)
        x_hat = (x - mean) / std

        def backward(grad):
            d_shift = grad.sum(axis=0, keepdims=True)
            d_scale = (grad * x_hat).sum(axis=0, keepdims=True)
            self._gradients.update(norm_shift=(..., d_shift), norm_scale=(..., d_scale))
            return (
                weights["norm_scale"]
                / std
                * (grad - (d_shift + x_hat * d_scale) / len(x))
            )

        self._record(backward)
        return x_hat * weights["norm_scale"] + weights["norm_shift"]

    def recurrent(self, tokens: np.ndarray) -> np.ndarray:
        """Embed ``tokens[user, level, time]``, run one GRU per level, and concatenate the final hidden states.

        The computation is vectorised across levels in ``[level, unit, user]`` arrays, and each distinct token is
        projected only once. Inputs are gathered per time step so that the working arrays stay in the CPU cache.
        """
        emb, w, u, b = (self.weights[name] for name in ("emb", "w", "u", "b"))
        n_users, n_levels, seq_len = tokens.shape
        n_units = u.shape[1]
        token_ids = tokens.T + emb.shape[1] * np.arange(n_levels)[:, None]
        is_used = np.bincount(token_ids.ravel()) > 0
        unique_ids = np.flatnonzero(is_used)
        inverse = (np.cumsum(is_used) - 1)[token_ids.ravel()]
        emb_indices = np.divmod(unique_ids, emb.shape[1])
        level_ends = np.searchsorted(emb_indices[0], range(1, n_levels))
        embedded = np.split(emb[emb_indices], level_ends)
        projected = np.vstack([embedded[k] @ w[k] + b[k] for k in range(n_levels)])
        u_gates = u[..., : 2 * n_units]
        u_candidate = u[..., 2 * n_units :]

        state, history = np.zeros((n_levels, n_units, n_users), emb.dtype), []
        for step_indices in inverse.reshape(token_ids.shape):
            step_inputs = projected.take(step_indices, axis=0).mT.copy()
            gates = u_gates.mT @ state
            gates += step_inputs[:, : 2 * n_units]
            gates *= 0.2
            gates += 0.5
            gates.clip(0, 1, out=gates)
            update, reset = gates[:, :n_units].copy(), gates[:, n_units:].copy()
            candidate = u_candidate.mT @ (reset * state)
            candidate += step_inputs[:, 2 * n_units :]
            np.tanh(candidate, out=candidate)
            if self.rng is not None:
                history.append(
                    (state, update, reset, candidate, (gates > 0) & (gates < 1))
                )
            state = update * state + (1 - update) * candidate

        def backward(grad):
            d_state = grad.T.reshape(state.shape)
            d_inputs = np.empty((3 * n_units, seq_len, n_levels, n_users), emb.dtype)
            d_u_gates = np.zeros_like(u_gates)
            d_u_candidate = np.zeros_like(u_candidate)
            for d_step in d_inputs.transpose(1, 2, 0, 3)[::-1]:
                prev_state, update, reset, candidate, is_unclipped = history.pop()
                d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
                d_reset_state = u_candidate @ d_candidate
                d_gates = np.concatenate(
                    [d_state * (prev_state - candidate), d_reset_state * prev_state],
                    axis=1,
                )
                d_gates *= 0.2
                d_gates *= is_unclipped
                d_step[:, : 2 * n_units], d_step[:, 2 * n_units :] = (
                    d_gates,
                    d_candidate,
                )
                d_u_gates += prev_state @ d_gates.mT
                d_u_candidate += (reset * prev_state) @ d_candidate.mT
                d_state = d_state * update + d_reset_state * reset + u_gates @ d_gates
            # Downcast so that NumPy can use radix sort, which it only does for small integer types.
            order = np.argsort(
                inverse.astype(np.min_scalar_type(len(unique_ids))), kind="stable"
            )
            starts = np.searchsorted(inverse[order], np.arange(len(unique_ids)))
            # One row per unit keeps each token's occurrences contiguous in memory while they are summed.
            sums = [
                np.add.reduceat(d_unit.take(order), starts)
                for d_unit in d_inputs.reshape(3 * n_units, -1)
            ]
            d_projected = np.split(np.stack(sums, axis=1), level_ends)
            self._gradients.update(
                emb=(
                    emb_indices,
                    np.vstack([d_projected[k] @ w[k].T for k in range(n_levels)]),
                ),
                w=(
                    ...,
                    np.stack([embedded[k].T @ d_projected[k] for k in range(n_levels)]),
                ),
                b=(
                    ...,
                    np.stack(
                        [d_level.sum(axis=0, keepdims=True) for d_level in d_projected]
                    ),
                ),
                u=(..., np.concatenate([d_u_gates, d_u_candidate], axis=2)),
            )

        self._record(backward)
        return state.reshape(n_levels * n_units, n_users).T
