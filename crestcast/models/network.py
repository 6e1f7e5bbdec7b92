"""NumPy forward pass, gradients and optimizer for the regressor, run per block within a task."""

import itertools
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np

from crestcast.functions.vectors import row_slices
from crestcast.settings import DEFAULT_SPEC, SEED

HIDDEN_WIDTH = 50

# Adam's decay rates and epsilon, as proposed by Kingma and Ba (2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8

# Number of activations computed per chunk, sized to fit in the CPU cache.
CACHE_BLOCK_VALUES = 1 << 14
# Number of samples per gradient computation.
TILE_ROWS = 4096
# Matrix multiplication repacks both operands, which is not worth it at or below this row count.
_SMALL_MATRIX_ROWS = 3
# Use a tile's moments only if the units and samples that may flip activation are within these limits.
_TRACKED_UNITS = 6
_UNCERTAIN_FRACTION = 0.5
# Errors computed from moments lose too much precision to cancellation below this relative size.
_MIN_RESIDUAL = 1e-5


def count_weights(inputs: int, hidden: int) -> int:
    """Return the number of weights, including biases, in a network of this shape."""
    return hidden * (inputs + 1) + hidden * (hidden + 1) + hidden + 1


class ErrorSums(NamedTuple):
    """Partial error and gradient sums that can be added across blocks to get shard totals."""

    squared: float
    absolute: float
    gradient: np.ndarray


@dataclass(frozen=True, eq=False)
class Network:
    """Feedforward regressor `W3 (W2 max(0, W1 x + b1) + b2) + b3`. Only the first layer uses ReLU.

    `weights` stores W1, b1, W2, b2, W3 and b3 in that order, with one matrix row per unit.
    """

    weights: np.ndarray
    inputs: int = DEFAULT_SPEC.width
    hidden: int = HIDDEN_WIDTH

    def __post_init__(self) -> None:
        expected = count_weights(self.inputs, self.hidden)
        if self.weights.shape != (expected,):
            raise ValueError(
                f"a network with {self.inputs} inputs and {self.hidden} hidden units has "
                f"{expected} weights, not {self.weights.size}"
            )

    @classmethod
    def random(
        cls,
        inputs: int = DEFAULT_SPEC.width,
        hidden: int = HIDDEN_WIDTH,
        seed: int = SEED,
    ) -> Self:
        """Initialize a network with weights drawn uniformly from +/- 1 / sqrt(fan_in)."""
        fan_in = np.full(count_weights(inputs, hidden), hidden)
        fan_in[: hidden * (inputs + 1)] = inputs
        weights = np.random.default_rng(seed).uniform(-1, 1, fan_in.size) / np.sqrt(
            fan_in
        )
        return cls(weights, inputs, hidden)

    def with_weights(self, weights: np.ndarray) -> Self:
        """Return a network of the same shape with the given weights."""
        return replace(self, weights=weights)

    def ignoring(self, positions: range) -> Self:
        """Return a copy that masks the inputs at `positions` by zeroing their weights."""
        masked = self.with_weights(self.weights.copy())
        masked.layers()[0][:, positions] = 0
        return masked

    def layers(self) -> tuple[np.ndarray, ...]:
        """Return W1, b1, W2, b2, W3 and b3 as views of `weights`."""
        units = self.hidden
        sizes = [units * self.inputs, units, units * units, units, units, 1]
        bounds = itertools.pairwise(itertools.accumulate(sizes, initial=0))
        w1, b1, w2, b2, w3, b3 = (self.weights[start:end] for start, end in bounds)
        return w1.reshape(units, self.inputs), b1, w2.reshape(units, units), b2, w3, b3

    def readout(self) -> tuple[np.ndarray, float]:
        """Collapse the last two layers into one linear map and return its slopes and offset."""
        _, _, w2, b2, w3, b3 = self.layers()
        return w3 @ w2, w3 @ b2 + b3[0]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row."""
        w1, b1, *_ = self.layers()
        slopes, offset = self.readout()
        return np.maximum(features @ w1.T + b1, 0) @ slopes + offset

    def squared_error(self, features: np.ndarray, labels: np.ndarray) -> float:
        """Return the sum of squared prediction errors, preparing the layers once for all rows."""
        w1, b1, *_ = self.layers()
        slopes, offset = self.readout()
        w1_t, outputs = w1.T.copy(), np.empty(len(labels))
        for rows in row_slices(len(labels), self.hidden, CACHE_BLOCK_VALUES):
            preactivations = features[rows] @ w1_t
            preactivations += b1
            np.matmul(
                np.maximum(preactivations, 0, out=preactivations),
                slopes,
                out=outputs[rows],
            )
        errors = outputs + offset - labels
        return errors @ errors

    def error_sums(self, features: np.ndarray, labels: np.ndarray) -> ErrorSums:
        """Return the squared and absolute error sums and the gradient of the squared error."""
        accumulator = ErrorAccumulator(self)
        for rows in row_slices(len(labels), 1, TILE_ROWS):
            accumulator.add(
                features[rows], labels[rows], compute_feature_bounds(features[rows])
            )
        return accumulator.sums()


def compute_feature_bounds(features: np.ndarray) -> np.ndarray:
    """Return the minimum and maximum of each feature as a two-row array."""
    return np.array([features.min(axis=0), features.max(axis=0)])


def get_active_inputs(bounds: np.ndarray) -> np.ndarray:
    """Return the indices of features that are not always 0, plus a trailing index for the bias."""
    return np.flatnonzero(np.append(bounds.any(axis=0), True))


def build_input_matrix(features: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per input and one column per sample. The bias row is all ones."""
    return np.vstack([features.T[inputs[:-1]], np.ones(len(features))])


def compute_moments(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the inputs, with the label appended as an extra input."""
    augmented = np.vstack([values, labels])
    return augmented @ augmented.T


class _ActivationMargins(NamedTuple):
    """A tile's per-sample margins to the ReLU threshold of `units`, computed with `weights`.

    `sides` is 1 for units that were active for most samples and -1 otherwise. Samples in the
    minority activation state have negative `distances`.
    """

    units: np.ndarray
    weights: np.ndarray
    sides: np.ndarray
    distances: np.ndarray

    def doubtful(self, first_layer: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return indices of samples that `first_layer` may put in a minority state, given `bounds`."""
        delta = (self.weights - first_layer[self.units]) * self.sides
        max_decrease = (delta[:, :-1] * bounds[:, None]).max(axis=0).sum(
            axis=1
        ) + delta[:, -1]
        return np.flatnonzero(~(self.distances > max_decrease[:, None]).all(axis=0))


class ErrorAccumulator:
    """Accumulates a network's error sums one tile at a time.

    When a tile's samples have similar magnitudes, most units are always inactive or always active.
    Inactive units contribute nothing and active units collapse into one linear map, so only the
    rest are evaluated individually. `ranges` holds each unit's pre-activation bounds per tile.
    Weights change little per step, so a `previous` accumulator over the same tiles tightens these
    bounds and resolves more units.

    Setting `keeps_margins` lets the next accumulator skip most samples; see `add_moments`.
    """

    def __init__(
        self,
        network: Network,
        previous: Self | None = None,
        keeps_margins: bool = False,
    ) -> None:
        self.network = network
        self.rows = self.units_worked_out = 0
        self.ranges: list[np.ndarray] = []
        self._keeps_margins = keeps_margins
        self._margins: list[_ActivationMargins | None] = []
        self._earlier_margins = previous._margins if previous else []
        self._w1, self._b1, *_ = network.layers()
        self._slopes, self._offset = network.readout()
        self._range_within = _make_bounds_propagator(self._w1, self._b1)
        self._earlier_ranges = previous.ranges if previous else []
        if previous:
            self._shift_within = _make_bounds_propagator(
                self._w1 - previous._w1, self._b1 - previous._b1
            )
        self._squared = self._absolute = self._total = 0.0
        self._first_layer = np.column_stack([self._w1, self._b1])
        self._to_output = self._slopes[:, None] * self._first_layer
        self._passed_back = np.zeros_like(self._first_layer)

    def expect(self, bounds: np.ndarray) -> None:
        """Precompute `ranges` for upcoming tiles from their `bounds`, batched for speed."""
        ranges = self._range_within(bounds)
        if previous := self._earlier_ranges[
            len(self.ranges) : len(self.ranges) + len(bounds)
        ]:
            shifted = previous + self._shift_within(bounds)
            np.maximum(ranges[:, 0], shifted[:, 0], out=ranges[:, 0])
            np.minimum(ranges[:, 1], shifted[:, 1], out=ranges[:, 1])
        self.ranges.extend(ranges)

    def add(self, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray) -> None:
        """Accumulate samples whose features lie within `bounds`."""
        inputs = get_active_inputs(bounds)
        self.add_values(inputs, build_input_matrix(features, inputs), labels, bounds)

    def add_values(
        self,
        inputs: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        """Accumulate samples given the `values` of their `inputs`. All other features are 0."""
        low, high = self._next_range(bounds)
        self._move_on(None)
        if not len(labels):
            return
        # Units with NaN bounds are evaluated individually so that the NaN propagates.
        [always_active], [units] = (low > 0).nonzero(), (
            ~((low > 0) | (high < 0))
        ).nonzero()
        linear = self._to_output[always_active].sum(axis=0, keepdims=True)
        coefficients = np.concatenate([linear, self._first_layer[units]])
        products = _matmul(coefficients.take(inputs, axis=1), values)
        high[units] = maxima = products[1:].max(axis=1)
        self.units_worked_out += len(units)

        if (inactive := maxima <= 0).any():
            units = units[~inactive]
            products = products[np.append(True, ~inactive)]
        errors, activations = products[0], products[1:]
        errors += self._offset - labels
        if self._keeps_margins and len(units) <= _TRACKED_UNITS:
            mostly_active = [
                2 * np.count_nonzero(mask) > len(labels) for mask in activations > 0
            ]
            sides = np.where(mostly_active, 1.0, -1.0)[:, None]
            self._margins[-1] = _ActivationMargins(
                units, self._first_layer[units], sides, activations * sides
            )
        if len(units):
            low[units] = activations.min(axis=1)
            errors += self._slopes[units].dot(
                np.maximum(activations, 0, out=activations)
            )
            np.multiply(activations > 0, errors, out=activations)

        backprop = np.zeros((len(products), coefficients.shape[1]))
        backprop[:, inputs] = _matmul(products, values.T)
        self._passed_back[always_active] += backprop[0]
        self._passed_back[units] += backprop[1:]
        self.rows += len(labels)
        self._squared += errors @ errors
        self._absolute += np.abs(errors).sum()
        self._total += backprop[0, -1]

    def add_moments(
        self,
        inputs: np.ndarray,
        moments: np.ndarray,
        bounds: np.ndarray,
        get_samples: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> bool:
        """Accumulate a tile from its `moments`. Return False if that is infeasible or too costly.

        The network is linear over samples with the same activation pattern, so their sums follow
        from the moments. A correction is applied for samples whose pattern may differ, using the
        values and labels from `get_samples`. The absolute error cannot be derived from moments
        and is set to NaN.
        """
        margins = (
            self._earlier_margins[len(self._margins)] if self._earlier_margins else None
        )
        if margins is None or not moments.size:
            return False
        (low, high), units = self._next_range(bounds), margins.units
        active = low > 0
        resolved = active | (high < 0)
        active[units], resolved[units] = margins.sides[:, 0] > 0, True
        if not resolved.all():
            return False
        num_rows = margins.distances.shape[1]
        uncertain = margins.doubtful(self._first_layer, bounds)
        if len(uncertain) > _UNCERTAIN_FRACTION * num_rows:
            return False
        error_weights = np.append(self._to_output[active].sum(axis=0)[inputs], -1)
        error_weights[-2] += self._offset
        error_moments = moments @ error_weights
        squared_error = error_moments @ error_weights
        if not squared_error > _MIN_RESIDUAL * (moments.diagonal() @ error_weights**2):
            return False

        backprop = np.zeros((1 + len(units), self._first_layer.shape[1]))
        if len(uncertain):
            values, labels = get_samples(uncertain)
            preactivations = _matmul(
                self._first_layer[units].take(inputs, axis=1), values
            )
            flips = np.subtract(preactivations > 0, margins.sides > 0, dtype=float)
            correction = self._slopes[units].dot(flips * preactivations)
            errors = error_weights[:-1] @ values - labels + correction
            squared_error += correction @ (2 * errors - correction)
            backprop[:, inputs] = _matmul(
                np.vstack([correction, flips * errors]), values.T
            )
        backprop[0, inputs] += error_moments[:-1]
        self._passed_back[active] += backprop[0]
        self._passed_back[units] += backprop[1:]
        self.rows += num_rows
        self._squared += squared_error
        self._absolute = np.nan
        self._total += backprop[0, -1]
        self._move_on(margins)
        return True

    def sums(self) -> ErrorSums:
        """Return the error sums and gradient over all accumulated samples."""
        w1, b1, w2, b2, w3, _ = self.network.layers()
        weight_terms = self._passed_back[:, :-1]
        bias_terms = self._passed_back[:, -1]
        activation_terms = (w1 * weight_terms).sum(axis=1) + b1 * bias_terms
        layer_gradients = [
            (self._slopes[:, None] * weight_terms).ravel(),
            self._slopes * bias_terms,
            np.outer(w3, activation_terms).ravel(),
            w3 * self._total,
            w2 @ activation_terms + b2 * self._total,
            [self._total],
        ]
        return ErrorSums(
            self._squared, self._absolute, 2 * np.concatenate(layer_gradients)
        )

    def _next_range(self, bounds: np.ndarray) -> np.ndarray:
        if len(self.ranges) == len(self._margins):
            self.expect(bounds[None])
        return self.ranges[len(self._margins)]

    def _move_on(self, margins: _ActivationMargins | None) -> None:
        """Advance to the next tile, releasing this tile's previous margins to save memory."""
        if self._earlier_margins:
            self._earlier_margins[len(self._margins)] = None
        self._margins.append(margins)


def _matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (
        rows @ matrix
        if len(rows) > _SMALL_MATRIX_ROWS
        else (rows[:, None] @ matrix)[:, 0]
    )


def _make_bounds_propagator(
    weights: np.ndarray, biases: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that propagates per-tile input bounds through a linear layer."""
    negative = np.minimum(weights, 0)
    positive = np.maximum(weights, 0)
    interval_weights = np.block([[positive, negative], [negative, positive]]).T
    shape = (-1, 2, len(biases))
    return (
        lambda bounds: (bounds.reshape(len(bounds), -1) @ interval_weights).reshape(
            shape
        )
        + biases
    )


class AdamOptimizer:
    """Adam optimizer for mean squared error over a fixed set of rows. Moments start at 0.

    `mse` and `mae` record the errors measured before each step.
    """

    def __init__(self, network: Network, rows: int, learning_rate: float) -> None:
        self.network = network
        self.rows = rows
        self.learning_rate = learning_rate
        self.mse: list[float] = []
        self.mae: list[float] = []
        self._mean = self._square = np.zeros_like(network.weights)

    def step(self, sums: ErrorSums) -> None:
        """Update the network, given its current error sums over all rows."""
        self.mse.append(float(sums.squared / self.rows))
        self.mae.append(float(sums.absolute / self.rows))
        gradient = sums.gradient / self.rows
        self._mean = _BETA_1 * self._mean + (1 - _BETA_1) * gradient
        self._square = _BETA_2 * self._square + (1 - _BETA_2) * gradient**2
        m_hat = self._mean / (1 - _BETA_1 ** len(self.mse))
        v_hat = self._square / (1 - _BETA_2 ** len(self.mse))
        update = self.learning_rate * m_hat / (np.sqrt(v_hat) + _EPSILON)
        self.network = self.network.with_weights(self.network.weights - update)


def fit_full_batch(
    network: Network,
    features: np.ndarray,
    labels: np.ndarray,
    steps: int,
    learning_rate: float,
) -> AdamOptimizer:
    """Run full-batch Adam steps on in-memory data and return the optimizer."""
    optimizer = AdamOptimizer(network, len(labels), learning_rate)
    for _ in range(steps):
        optimizer.step(optimizer.network.error_sums(features, labels))
    return optimizer
