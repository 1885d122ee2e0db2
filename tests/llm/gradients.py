"""Check analytic gradients against finite differences."""

import numpy as np
import pytest


def assert_gradients_match(model, loss_and_gradients) -> None:
    """Check gradients along one random direction per weight array, in double precision."""
    rng, step = np.random.default_rng(0), 1e-7
    model.weights = {
        name: value.astype(np.float64) for name, value in model.weights.items()
    }
    _, gradients = loss_and_gradients()
    assert gradients.keys() == model.weights.keys()
    for name, weight in model.weights.items():
        direction = rng.normal(size=weight.shape) * (gradients[name] != 0)
        assert direction.any(), name
        weight += step * direction
        loss_plus, _ = loss_and_gradients()
        weight -= 2 * step * direction
        loss_minus, _ = loss_and_gradients()
        weight += step * direction
        slope = np.vdot(gradients[name], direction)
        assert (loss_plus - loss_minus) / (2 * step) == pytest.approx(
            slope, rel=1e-3, abs=1e-5
        ), name
