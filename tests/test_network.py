"""Tests for network numerics against finite differences and a reference implementation."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crestcast.models.network import (
    Network,
    ErrorAccumulator,
    compute_feature_bounds,
    fit_full_batch,
)
from tests import brute_force

sizes = st.integers(1, 12)


@given(rows=st.integers(1, 3000), inputs=sizes, hidden=sizes, seed=st.integers(0, 100))
@settings(deadline=None, max_examples=40, database=None)
def test_outputs_and_gradients_match_reference(rows, inputs, hidden, seed):
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(rows, inputs))
    labels = rng.normal(size=rows)
    network = Network.random(inputs, hidden, seed)
    outputs = brute_force.forward(network.weights, features, hidden)
    gradient = brute_force.gradient(network.weights, features, labels, hidden)
    sums = network.error_sums(features, labels)
    assert network.predict(features) == pytest.approx(outputs)
    assert sums.absolute == pytest.approx(np.abs(outputs - labels).sum())
    assert sums.gradient / rows == pytest.approx(gradient)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20, 4))
    labels = rng.normal(size=20)
    network = Network.random(4, 3)

    def compute_loss(delta):
        return (
            network.with_weights(network.weights + delta)
            .error_sums(features, labels)
            .squared
        )

    perturbations = 1e-6 * np.eye(network.weights.size)
    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6 for delta in perturbations
    ]
    assert network.error_sums(features, labels).gradient == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_always_active_and_dead_units_are_not_evaluated_individually():
    rng = np.random.default_rng(2)
    features = np.repeat([10, 50], 200)[:, None] * rng.uniform(0.8, 1.2, (400, 52))
    labels = features.mean(axis=1)
    network = Network.random()
    accumulator = None
    evaluated_counts = []
    for step_size in (0, 0.001, 0.001, 0.01, 0.1):
        network = network.with_weights(
            network.weights + step_size * rng.choice([-1, 1], 5251)
        )
        accumulator = ErrorAccumulator(network, accumulator)
        for batch_slice in (slice(200), slice(200, 400)):
            accumulator.add(
                features[batch_slice],
                labels[batch_slice],
                compute_feature_bounds(features[batch_slice]),
            )
        gradient = brute_force.gradient(
            network.weights, features, labels, network.hidden
        )
        assert accumulator.sums().gradient / 400 == pytest.approx(gradient)
        evaluated_counts.append(accumulator.units_worked_out)
    assert 0 < evaluated_counts[1] < evaluated_counts[0] < 2 * network.hidden


def test_squared_error_computes_readout_once_for_large_input(monkeypatch):
    rng = np.random.default_rng(3)
    network = Network.random()
    readout_calls = []
    original_readout = Network.readout
    features = rng.normal(size=(5000, 52))
    labels = rng.normal(size=5000)
    monkeypatch.setattr(
        Network,
        "readout",
        lambda self: readout_calls.append(self) or original_readout(self),
    )
    errors = brute_force.forward(network.weights, features, network.hidden) - labels
    assert network.squared_error(features, labels) == pytest.approx(
        errors @ errors, rel=1e-12
    )
    assert len(readout_calls) == 1


def test_relu_gradient_is_zero_at_zero():
    network = Network.random(2, 3)
    network.layers()[1][:] = 0
    gradient = network.error_sums(np.zeros((1, 2)), np.ones(1)).gradient
    assert not network.with_weights(gradient).layers()[1].any()


@pytest.mark.parametrize("steps", [0, 1, 20])
def test_fit_full_batch_matches_reference_adam(steps):
    rng = np.random.default_rng(1)
    features = rng.uniform(0, 50, (30, 52))
    labels = rng.uniform(0, 50, 30)
    initial_network = Network.random()
    samples_pdf = pd.DataFrame({"features": list(features), "label": labels})
    weights, _ = brute_force.train_adam(initial_network.weights, samples_pdf, steps)
    assert fit_full_batch(
        initial_network, features, labels, steps, 0.01
    ).network.weights == pytest.approx(weights)


def test_initial_weights_are_scaled_by_fan_in():
    w1, b1, *output_params = Network.random(inputs=400, hidden=25).layers()
    assert 0.049 < max(np.abs(w1).max(), np.abs(b1).max()) <= 1 / 20
    assert 0.19 < max(np.abs(param).max() for param in output_params) <= 1 / 5


def test_default_network_requires_5251_weights():
    with pytest.raises(ValueError, match="has 5251 weights, not 10"):
        Network(np.zeros(10))
