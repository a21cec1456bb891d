"""A NumPy implementation of a character-level BiLSTM-CRF (Huang, Xu and Yu, 2015).

Arrays use a (time, feature, window) layout, so each time step is vectorized over a batch of
windows. Both directions advance in the same step. Gates use softsign, ``x / (1 + |x|)``, which
trains like tanh at a fraction of the cost. Tag 0 marks non-PII text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Vocabulary size: ASCII, with all digits mapped to "0", plus a final symbol for all non-ASCII.
NUM_SYMBOLS = 129

_EMBEDDING, _HIDDEN = 7, 12
_LEARNING_RATE, _LONGEST_GRADIENT = 0.04, 5.0


class Network(NamedTuple):
    """Model weights. The last column of ``gates`` is the bias; ``transitions`` is [from, to]."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray


class _LstmStep(NamedTuple):
    """Inputs and activations of both LSTM directions at one time step."""

    inputs: np.ndarray
    signs: np.ndarray
    gates: np.ndarray
    earlier_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


def to_symbols(text: str) -> np.ndarray:
    """Map each code point to its symbol ID in the network's vocabulary."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbols = np.minimum(code_points, NUM_SYMBOLS - 1).astype(np.uint8)
    symbols[(symbols > ord("0")) & (symbols <= ord("9"))] = ord("0")
    return symbols


def init_network(num_tags: int, rng: np.random.Generator) -> Network:
    """Initialize random weights, with similar letter embeddings and a forget gate bias of 1."""
    embedding = rng.normal(size=(_EMBEDDING, NUM_SYMBOLS))
    letters = [
        symbol for symbol in range(NUM_SYMBOLS) if chr(symbol).isalpha() or symbol > 127
    ]
    embedding[:, letters] = 0.1 * embedding[:, letters] + rng.normal(
        size=(_EMBEDDING, 1)
    )
    gates = rng.normal(scale=0.2, size=(2, 4 * _HIDDEN, _EMBEDDING + _HIDDEN + 1))
    gates[:, _HIDDEN : 2 * _HIDDEN, -1] = 1
    output = rng.normal(scale=0.2, size=(2, num_tags, _HIDDEN))
    weights = embedding, gates, output, 2 * np.eye(num_tags)
    return Network(*(param.astype(np.float32) for param in weights))


def train(network: Network, batches: list[tuple[np.ndarray, np.ndarray]]) -> Network:
    """Train the weights in place with Adam, taking one step per (symbols, tags) batch."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (symbols, tags) in enumerate(batches, start=1):
        _, grads = loss_and_gradients(network, symbols, tags)
        grad_norm = np.sqrt(sum(np.sum(grad**2) for grad in grads))
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / len(batches)))
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            clipped_grad = grad * (
                _LONGEST_GRADIENT / max(grad_norm, _LONGEST_GRADIENT)
            )
            m += 0.1 * (clipped_grad - m)
            v += 0.01 * (clipped_grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )
    return network


def decode(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return the most likely tags by Viterbi decoding. Input and output are (time, window)."""
    scores = compute_emissions(network, _run_bilstm(network, symbols), symbols.shape)
    transitions = network.transitions[:, :, None]
    for previous, current in zip(scores, scores[1:]):
        current += (previous[:, None] + transitions).max(axis=0)
    tags = np.empty(symbols.shape, np.uint8)
    tags[-1] = scores[-1].argmax(axis=0)
    for t in reversed(range(len(tags) - 1)):
        path_scores = scores[t] + network.transitions.take(tags[t + 1], axis=1)
        pii_windows = np.flatnonzero(path_scores.max(axis=0) > path_scores[0])
        tags[t] = 0
        tags[t, pii_windows] = path_scores[:, pii_windows].argmax(axis=0)
    return tags


def compute_emissions(
    network: Network, steps: Iterator[_LstmStep], shape: tuple[int, int]
) -> np.ndarray:
    """Return emission scores with shape (time, tag, window)."""
    scores = np.zeros(
        (shape[0], len(network.transitions), shape[1]), network.output.dtype
    )
    for t, step in enumerate(steps):
        forward, backward = network.output @ step.hidden
        scores[t] += forward
        scores[-1 - t] += backward
    return scores


def loss_and_gradients(
    network: Network, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Network]:
    """Return the mean negative log-likelihood per window and its gradient for each weight."""
    steps = list(_run_bilstm(network, symbols))
    loss, d_scores, d_transitions = _crf_loss(
        compute_emissions(network, iter(steps), symbols.shape),
        network.transitions,
        tags,
    )
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    cache = _LstmStep(*map(np.stack, zip(*steps)))
    d_preacts, d_inputs = _backprop_through_time(
        network, cache, network.output.mT @ d_scores
    )
    d_embedded = d_inputs[:, 0, :_EMBEDDING] + d_inputs[::-1, 1, :_EMBEDDING]
    d_embedding = [
        np.bincount(symbols.ravel(), row.ravel(), NUM_SYMBOLS)
        for row in d_embedded.swapaxes(0, 1)
    ]
    d_gates = (d_preacts @ cache.inputs.mT).sum(0)
    d_output = (d_scores @ cache.hidden.mT).sum(0)
    return loss, Network(np.array(d_embedding), d_gates, d_output, d_transitions)


def _softsign(values: np.ndarray) -> np.ndarray:
    result = np.abs(values)
    result += 1
    return np.divide(values, result, out=result)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    """Split the stacked gates into input, forget and output gates."""
    return [gates[..., i * _HIDDEN : (i + 1) * _HIDDEN, :] for i in range(3)]


def _run_bilstm(network: Network, symbols: np.ndarray) -> Iterator[_LstmStep]:
    """Run the forward (index 0) and backward (index 1) LSTMs, yielding each time step."""
    dtype = network.gates.dtype
    batch_size = symbols.shape[1]
    embedded = network.embedding.take(symbols, axis=1)
    hidden = cell = np.zeros((2, _HIDDEN, batch_size), dtype)
    for t in range(len(symbols)):
        inputs = np.empty((2, network.gates.shape[2], batch_size), dtype)
        inputs[0, :_EMBEDDING], inputs[1, :_EMBEDDING] = (
            embedded[:, t],
            embedded[:, -1 - t],
        )
        inputs[:, _EMBEDDING:-1], inputs[:, -1] = hidden, 1
        activations = _softsign(network.gates @ inputs)
        gates = activations[:, :-_HIDDEN] * 0.5
        gates += 0.5
        input_gate, forget_gate, output_gate = _split_gates(gates)
        prev_cell, cell = cell, forget_gate * cell
        cell += input_gate * activations[:, -_HIDDEN:]
        cell_activation = _softsign(cell)
        hidden = output_gate * cell_activation
        yield _LstmStep(inputs, activations, gates, prev_cell, cell_activation, hidden)


def _backprop_through_time(
    network: Network, cache: _LstmStep, d_hidden_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate hidden state gradients to each step's gate pre-activations and inputs."""
    input_gate, forget_gate, output_gate = _split_gates(cache.gates)
    factors = [
        cache.signs[..., -_HIDDEN:, :],
        cache.earlier_cell,
        cache.squashed_cell,
        2 * input_gate,
    ]
    d_preacts = 0.5 * (1 - np.abs(cache.signs)) ** 2 * np.concatenate(factors, axis=2)
    hidden_wrt_cell = output_gate * (1 - np.abs(cache.squashed_cell)) ** 2
    d_inputs = np.empty_like(cache.inputs)
    transposed_weights = network.gates.mT.copy()
    d_recurrent = d_cell = 0
    for t in reversed(range(len(d_preacts))):
        d_hidden = d_hidden_states[t] + d_recurrent
        d_cell = d_cell + d_hidden * hidden_wrt_cell[t]
        d_preacts[t] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        np.matmul(transposed_weights, d_preacts[t], out=d_inputs[t])
        d_recurrent = d_inputs[t, :, _EMBEDDING:-1]
        d_cell = d_cell * forget_gate[t]
    return d_preacts, d_inputs


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its score and transition gradients, using scaled forward-backward."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores, dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scales = np.empty(tags.shape)
    for t in range(len(tags)):
        if t:
            alpha[t] *= exp_transitions.T @ alpha[t - 1]
        scales[t] = alpha[t].sum(axis=0)
        alpha[t] /= scales[t]
    exp_scores /= scales[:, None]
    for t in reversed(range(1, len(tags))):
        beta[t - 1] = exp_transitions @ (exp_scores[t] * beta[t])
    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (alpha[:-1] @ (exp_scores * beta)[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(scales).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    batch_size = tags.shape[1]
    d_scores = ((alpha * beta - one_hot) / batch_size).astype(scores.dtype)
    return loss / batch_size, d_scores, (expected_counts - observed_counts) / batch_size
