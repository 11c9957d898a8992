"""Tests for which experiment steps run concurrently on the cluster and which run sequentially."""

import threading
from types import SimpleNamespace

from seedsift.experiments.trials import Trial
from seedsift.models.registry import MODEL_SPECS
from seedsift.plans import training


def test_iterative_models_fit_sequentially_and_others_concurrently(spark, monkeypatch):
    events = []
    barrier = threading.Barrier(3, timeout=10)

    def fake_fit(spec, splits):
        events.append(spec.key)
        if not spec.iterative_loss:
            barrier.wait()
        events.append(spec.key)
        return spec

    monkeypatch.setattr(Trial, "fit", fake_fit)
    monkeypatch.setattr(
        training, "load_splits", lambda *_, **__: SimpleNamespace(classes=("A",))
    )
    assert training.fit_trials(spark, "unread", *MODEL_SPECS) == list(MODEL_SPECS)
    assert events[6:] == ["logistic_regression"] * 2 + ["boosted_trees"] * 2
