"""A small GRU language model that predicts the next vocabulary unit of a text.

The output layer is a class-factored softmax: it predicts a class, then a unit within that class, so
each token needs two small softmaxes instead of one large one. Arrays have one column per token. See
Cho et al., "Learning phrase representations using RNN encoder-decoder", EMNLP 2014, and Mikolov et
al., "Extensions of recurrent neural network language model", ICASSP 2011.
"""

import math
from dataclasses import dataclass

import numpy as np

from trendmart.llm.batches import lengths_to_offsets, lengths_to_run_ids, concat_ranges
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# End-of-document marker. As an input it resets the hidden state, so it doubles as the start marker.
END_UNIT = 0
_LEAST_LANES = 4
_MOST_LANES = 512
_LEAST_UPDATES = 100
_SCORING_BATCH_SIZE = 8192
_UNUSED = 1e-12


@dataclass(frozen=True)
class NetworkShape:
    """Model dimensions: a state of size ``hidden`` and a vocabulary of ``classes * members`` units."""

    hidden: int = 16
    classes: int = 32
    members: int = 32

    @property
    def units(self) -> int:
        return self.classes * self.members


class Network:
    """GRU whose parameters are named views into a flat ``weights`` array (zeros by default)."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None):
        n_hidden = shape.hidden
        n_classes = shape.classes
        n_units = shape.units
        param_shapes = [
            (n_hidden, n_units),
            (3 * n_hidden, n_hidden),
            (3 * n_hidden, n_hidden),
            (3 * n_hidden, 1),
        ]
        param_shapes += [
            (n_classes, n_hidden),
            (n_classes, 1),
            (n_units, n_hidden),
            (n_units, 1),
        ]
        offsets = lengths_to_offsets([math.prod(dims) for dims in param_shapes])
        self.shape = shape
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        views = map(np.reshape, np.split(self.weights, offsets[1:-1]), param_shapes)
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.gate_bias,
            *output_params,
        ) = views
        self.to_class, self.class_bias, self.to_unit, self.unit_bias = output_params

    @classmethod
    def untrained(cls, shape: NetworkShape, unit_counts: np.ndarray) -> "Network":
        """Initialize a network that predicts the unigram distribution of ``unit_counts``."""
        network = cls(shape)
        rng = np.random.default_rng(0)
        for matrix in (network.embedding, network.from_input, network.from_state):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(shape.hidden), matrix.shape)
        # Spread the update gate biases so the state starts with both short- and long-term memory.
        network.gate_bias[: shape.hidden, 0] = np.linspace(-1, 3, shape.hidden)
        counts = np.maximum(unit_counts, _UNUSED).reshape(shape.classes, shape.members)
        class_counts = counts.sum(axis=1, keepdims=True)
        network.class_bias[:] = np.log(class_counts / class_counts.sum())
        network.unit_bias[:] = np.log(counts / class_counts).reshape(-1, 1)
        return network

    def train(self, units: np.ndarray, window: int, optimizer: "Adam") -> None:
        """Train on concatenated documents using truncated backpropagation through time.

        The stream is split into a batch of parallel sequences. Hidden states carry over between
        windows, while gradients are truncated at the start of each window.
        """
        batch_size = min(
            max(len(units) // (window * _LEAST_UPDATES), _LEAST_LANES), _MOST_LANES
        )
        stream = np.resize(units, -(-len(units) // batch_size) * batch_size)
        inputs, targets = (
            x.reshape(batch_size, -1).T.copy()
            for x in (np.r_[END_UNIT, stream[:-1]], stream)
        )
        state = np.zeros((self.shape.hidden, batch_size), self.weights.dtype)
        for start in range(0, len(inputs), window):
            steps = slice(start, start + window)
            gradient, state = self.gradient(inputs[steps], targets[steps], state)
            optimizer.descend(self.weights, gradient)

    def log_likelihoods(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each document concatenated in ``units``.

        Documents are batched by descending length, so the active ones are always the first columns.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        inputs = np.r_[END_UNIT, units[:-1]]
        active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        splits = (
            np.flatnonzero(
                np.diff(lengths_to_offsets(active_counts)[:-1] // _SCORING_BATCH_SIZE)
            )
            + 1
        )
        state = np.zeros((self.shape.hidden, len(order)), self.weights.dtype)
        totals = np.zeros(len(order))
        for steps in np.split(np.arange(len(active_counts)), splits):
            batch_sizes = active_counts[steps]
            doc_ranks = concat_ranges(0, batch_sizes)
            positions = starts[doc_ranks] + steps[lengths_to_run_ids(batch_sizes)]
            states = []
            for input_proj in np.split(
                self._drive(inputs[positions])[0], np.cumsum(batch_sizes)[:-1], axis=1
            ):
                state = self._step(input_proj, state[:, : input_proj.shape[1]])[0]
                states.append(state)
            log_probs = self._predict(np.hstack(states), units[positions])[0]
            totals[order[: batch_sizes[0]]] += np.bincount(doc_ranks, log_probs)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's mean loss gradient and final hidden state. Input rows are time steps."""
        n_hidden = self.shape.hidden
        grads = Network(self.shape, 0 * self.weights)
        tape = []
        for units in inputs:
            prev_state = state * (units != END_UNIT)
            input_proj, embedded = self._drive(units)
            state, *activations = self._step(input_proj, prev_state)
            tape.append((state, units != END_UNIT, prev_state, embedded, *activations))
        _, d_states = self._predict(
            np.hstack([step[0] for step in tape]), targets.ravel(), grads
        )

        d_state, d_embedded = 0, []
        for step, d_output in zip(tape[::-1], np.hsplit(d_states, len(tape))[::-1]):
            _, carry_mask, prev_state, embedded, update, reset, recurrent, candidate = (
                step
            )
            d_state = d_state + d_output
            d_carry = d_state * update
            d_candidate = d_state - d_carry
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            d_recurrent = d_candidate_preact * reset
            d_update_preact = d_candidate * update * (prev_state - candidate)
            d_gates = np.vstack(
                [
                    d_update_preact,
                    d_recurrent * recurrent * (1 - reset),
                    d_candidate_preact,
                ]
            )
            grads.from_input += d_gates @ embedded.T
            grads.gate_bias += d_gates.sum(axis=1, keepdims=True)
            d_embedded.append(self.from_input.T @ d_gates)
            d_gates[2 * n_hidden :] = d_recurrent
            grads.from_state += d_gates @ prev_state.T
            d_state = (d_carry + self.from_state.T @ d_gates) * carry_mask
        input_ids = inputs[::-1].ravel()
        for row, d_row in zip(grads.embedding, np.hstack(d_embedded)):
            row += np.bincount(input_ids, d_row, len(row))
        return grads.weights / inputs.size, state

    def _drive(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = self.embedding.take(units, axis=1)
        input_proj = self.from_input @ embedded
        input_proj += self.gate_bias
        return input_proj, embedded

    def _step(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next hidden state, followed by the activations needed for backpropagation."""
        n_hidden = self.shape.hidden
        state_proj = self.from_state @ state
        gates = _sigmoid(input_proj[: 2 * n_hidden] + state_proj[: 2 * n_hidden])
        update = gates[:n_hidden]
        reset = gates[n_hidden:]
        recurrent = state_proj[2 * n_hidden :]
        candidate = np.tanh(input_proj[2 * n_hidden :] + reset * recurrent)
        return (
            candidate + update * (state - candidate),
            update,
            reset,
            recurrent,
            candidate,
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, optionally, the gradient of the hidden states.

        Gradients are only computed if ``grads`` is given, which receives those of the output layer.
        """
        class_size = self.shape.members
        order = np.argsort((targets // class_size).astype(np.uint16), kind="stable")
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        states, (class_ids, member_ids) = states.take(order, axis=1), np.divmod(
            targets[order], class_size
        )
        offsets = lengths_to_offsets(np.bincount(class_ids)).tolist()
        class_slices = [
            (
                slice(class_id * class_size, (class_id + 1) * class_size),
                slice(start, end),
            )
            for class_id, (start, end) in enumerate(zip(offsets, offsets[1:]))
        ]
        class_logits = self.to_class @ states + self.class_bias
        unit_logits = np.hstack(
            [
                self.to_unit[u] @ states[:, t] + self.unit_bias[u]
                for u, t in class_slices
            ]
        )
        log_probs = (
            _softmax_loss(class_logits, class_ids)
            + _softmax_loss(unit_logits, member_ids)
        )[inverse]
        if grads is None:
            return log_probs, None

        grads.to_class += class_logits @ states.T
        grads.class_bias += class_logits.sum(axis=1, keepdims=True)
        d_states = self.to_class.T @ class_logits
        for units, tokens in class_slices:
            d_logits = unit_logits[:, tokens]
            grads.to_unit[units] = d_logits @ states[:, tokens].T
            grads.unit_bias[units] = d_logits.sum(axis=1, keepdims=True)
            d_states[:, tokens] += self.to_unit[units].T @ d_logits
        return log_probs, d_states.take(inverse, axis=1)


class Adam:
    """Adam optimizer (Kingma and Ba, ICLR 2015)."""

    def __init__(self, rate: float, beta1: float = 0.9, beta2: float = 0.99):
        self._rate = rate
        self._decay = beta1
        self._square_decay = beta2
        self._mean = self._square = self._steps = 0

    def descend(self, weights: np.ndarray, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - self._decay) * (gradient - self._mean)
        self._square += (1 - self._square_decay) * (gradient * gradient - self._square)
        denominator = (
            np.sqrt(self._square / (1 - self._square_decay**self._steps)) + 1e-5
        )
        weights -= (
            self._rate / (1 - self._decay**self._steps) * self._mean / denominator
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _softmax_loss(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the targets' log probabilities, overwriting ``logits`` with the loss gradient."""
    target_index = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_index]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / sum_exp
    logits[target_index] -= 1
    return target_logits - np.log(sum_exp)
