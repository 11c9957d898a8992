"""Job registry for the CLI, keyed by job name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from seedsift.plans import (
    evaluation,
    experiments,
    ingestion,
    naive_bayes,
    neighbors,
    noise,
    preparation,
    quality,
    reports,
    saved_results,
    scoring,
    stages,
    training,
)
from seedsift.streaming import results, scans, specimens

_MODULES = (
    *(
        ingestion,
        quality,
        preparation,
        noise,
        naive_bayes,
        neighbors,
        training,
        experiments,
    ),
    *(stages, scoring, evaluation, reports, saved_results, specimens, scans, results),
)


def _is_job(function: Callable) -> bool:
    """Check for a public function that requires only spark and data_dir and returns a DataFrame."""
    signature = inspect.signature(function)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and _is_job(function)
}
