"""A small causal self-attention network and its gradients, as they run inside a task.

The network reads windows of symbols and predicts a class at every position. Symbols are embedded,
and each layer adds masked self-attention and then a feed-forward step to that stream. Order enters
as a penalty on attention that grows with distance (Press et al., 2022).

Queries and keys pass through tanh, and the final stream is scaled to a mean square of 1. That
bounds all scores and logits, which are in bits, so a softmax is one power of two and one sum.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_LARGEST_SCORE, _LARGEST_LOGIT = 8.0, 40.0
_DISTANCE_PENALTY = 0.5
# Narrow matrices are multiplied about twice as fast in blocks of this many rows.
_BLOCK_ROWS = 512

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class AttentionNetwork:
    """The shape of a network. Its parameters are one flat array, so they can be averaged."""

    symbols: int = 2048
    classes: int = 48
    window: int = 32
    width: int = 16
    hidden: int = 32
    layers: int = 1

    @cached_property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """A head as wide as the stream needs only the products of its four matrices."""
        square = self.layers, self.width, self.width
        return {
            "symbols": (self.symbols, self.width),
            "query_key": square,
            "value_output": square,
            "expand": (self.layers, self.width, self.hidden),
            "contract": (self.layers, self.hidden, self.width),
            "classes": (self.width, self.classes),
            "bias": (self.classes,),
        }

    def initial(self, class_shares: np.ndarray, seed: int) -> np.ndarray:
        """Random parameters that predict each class by its share, whatever the context."""
        size = sum(map(math.prod, self.shapes.values()))
        parameters = np.random.default_rng(seed).normal(0, 0.5 / self.width**0.5, size)
        weights = self.unpack(parameters)
        weights["classes"][:], weights["bias"][:] = 0, np.log2(class_shares)
        return parameters.astype(np.float32)

    def unpack(self, parameters: np.ndarray) -> Weights:
        """Views of the flat array, by name."""
        ends = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        parts = map(np.reshape, np.split(parameters, ends), self.shapes.values())
        return dict(zip(self.shapes, parts))

    def constrain(self, weights: Weights) -> None:
        """Keep the output weights small enough for every logit to be within its bound."""
        limit = _LARGEST_LOGIT / self.width
        weights["classes"].clip(-limit, limit, out=weights["classes"])

    def log2_probabilities(
        self, weights: Weights, symbols: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Each target class's log probability, given the window's symbols up to its place."""
        odds = _exp2_in_place(
            _matmul(self._forward(weights, symbols)[0], weights["classes"])
        )
        ratios = odds.take(self._cells(targets)) / (odds @ np.exp2(weights["bias"]))
        return np.log2(ratios).reshape(targets.shape) + weights["bias"].take(targets)

    def backpropagate(
        self,
        weights: Weights,
        slopes: Weights,
        symbols: np.ndarray,
        targets: np.ndarray,
        counted: np.ndarray,
    ) -> None:
        """Fill ``slopes`` with the gradient of the mean loss over the ``counted`` positions."""
        stream, gains, tape = self._forward(weights, symbols)
        # The errors are odds * priors * scales. The two factors are applied to narrower matrices.
        odds = _exp2_in_place(_matmul(stream, weights["classes"]))
        priors = np.exp2(weights["bias"])
        totals = odds @ priors
        odds.ravel()[self._cells(targets)] -= totals / priors.take(targets.ravel())
        scales = (counted.ravel() / (totals * max(int(counted.sum()), 1)))[:, None]
        slopes["bias"][:] = scales[:, 0] @ odds * priors
        slopes["classes"][:] = _transposed_matmul(stream * scales, odds) * priors
        flow = _matmul(odds, (weights["classes"] * priors).T)
        flow -= stream * (_rowwise_dot(flow, stream) / self.width)
        flow *= scales * gains

        steepness = math.log(2) * _LARGEST_SCORE / self.width
        for layer in reversed(range(self.layers)):
            source, keys, queries, attention, shares, mixed, attended, active = tape[
                layer
            ]
            slopes["contract"][layer] = _transposed_matmul(active, flow)
            gated = _matmul(flow, weights["contract"][layer].T)
            gated *= active > 0
            slopes["expand"][layer] = _transposed_matmul(attended, gated)
            flow += _matmul(gated, weights["expand"][layer].T)

            slopes["value_output"][layer] = _transposed_matmul(mixed, flow)
            to_mixed = _matmul(flow, weights["value_output"][layer].T)
            to_mixed *= shares
            to_scores = self._windows(to_mixed) @ keys
            to_scores -= self._windows(_rowwise_dot(to_mixed, mixed))
            to_scores *= attention
            to_queries = (to_scores @ self._windows(source)).reshape(flow.shape)
            to_queries *= _tanh_derivative(queries) * steepness
            slopes["query_key"][layer] = _transposed_matmul(source, to_queries)
            to_source = self._windows(
                _matmul(to_queries, weights["query_key"][layer].T)
            )
            to_source += attention.mT @ self._windows(to_mixed)
            to_source += to_scores.mT @ self._windows(queries * steepness)
            flow += to_source.reshape(flow.shape) * _tanh_derivative(source)

        slopes["symbols"][:] = 0
        cells = self._symbol_cells.take(symbols, axis=0)
        np.add.at(slopes["symbols"].ravel(), cells.ravel(), flow.ravel())

    def _forward(self, weights: Weights, symbols: np.ndarray) -> tuple:
        """The final stream with a row for each position, its scaling, and each layer's results."""
        stream = weights["symbols"].take(symbols.ravel(), axis=0)
        tape = []
        for layer in range(self.layers):
            source = np.tanh(stream)
            queries = np.tanh(_matmul(source, weights["query_key"][layer]))
            keys = np.ascontiguousarray(self._windows(source).mT)
            attention = _exp2_in_place(
                self._windows(queries * (_LARGEST_SCORE / self.width)) @ keys
            )
            attention *= self._visible
            totals = attention.reshape(-1, self.window) @ np.ones(
                self.window, stream.dtype
            )
            # Dividing the mixture spares a pass over the wider matrix of attention.
            shares = 1 / totals[:, None]
            mixed = (attention @ self._windows(source)).reshape(source.shape)
            mixed *= shares
            attended = _matmul(mixed, weights["value_output"][layer])
            attended += stream
            active = _matmul(attended, weights["expand"][layer])
            active.clip(0, np.inf, out=active)
            stream = _matmul(active, weights["contract"][layer])
            stream += attended
            tape.append(
                (source, keys, queries, attention, shares, mixed, attended, active)
            )
        gains = 1 / np.sqrt(_rowwise_dot(stream, stream) / self.width + 1e-6)
        stream *= gains
        return stream, gains, tape

    @cached_property
    def _visible(self) -> np.ndarray:
        """The causal mask: a position sees itself and, ever more faintly, those before it."""
        distances = np.abs(
            np.subtract.outer(*[np.arange(self.window, dtype=np.float32)] * 2)
        )
        return np.tril(np.exp2(-_DISTANCE_PENALTY * distances))

    @cached_property
    def _symbol_cells(self) -> np.ndarray:
        return np.arange(self.symbols * self.width).reshape(self.symbols, self.width)

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(-1, self.window, rows.shape[1])

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return targets.ravel() + np.arange(0, targets.size * self.classes, self.classes)


class Adam:
    """The optimiser of Kingma and Ba (2015), which changes ``parameters`` in place.

    The rate rises over the first steps, and then falls with the root of their number, so one
    setting serves any amount of text. Weight decay keeps the tanh units from saturating.
    """

    _FADING = 0.9, 0.99
    _WARM_STEPS, _STEADY_STEPS = 10, 100
    _DECAY = 0.01

    def __init__(self, parameters: np.ndarray):
        self._parameters, self._steps = parameters, 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, rate: float) -> None:
        (first, second), self._steps = self._FADING, self._steps + 1
        # The tiny constant keeps the moments of unused symbols from fading into slow subnormals.
        gradient = gradient + 1e-15
        self._mean += (1 - first) * (gradient - self._mean)
        self._square += (1 - second) * (gradient * gradient - self._square)
        rate *= min(
            self._steps / self._WARM_STEPS,
            1,
            math.sqrt(self._STEADY_STEPS / self._steps),
        )
        self._parameters *= 1 - rate * self._DECAY
        scale = rate * math.sqrt(1 - second**self._steps) / (1 - first**self._steps)
        self._parameters -= scale * self._mean / (np.sqrt(self._square) + 1e-8)


def _exp2_in_place(scores: np.ndarray) -> np.ndarray:
    return np.exp2(scores, out=scores)


def _tanh_derivative(outputs: np.ndarray) -> np.ndarray:
    squares = np.square(outputs)
    return np.subtract(1, squares, out=squares)


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)[:, None]


def _matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``rows @ matrix``."""
    return (_blocks(rows) @ np.ascontiguousarray(matrix)).reshape(len(rows), -1)


def _transposed_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right``."""
    return (_blocks(left).mT @ _blocks(right)).sum(axis=0)


def _blocks(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, math.gcd(len(rows), _BLOCK_ROWS), rows.shape[1])
