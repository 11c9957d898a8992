"""Deterministic pseudorandom values derived from a row's key.

``rand(seed)`` changes with partitioning and when a task is retried on different input. Hashing
the seed, a stream name and the key gives each cell its own value, reproducible across runs.
"""

from seedsift.functions.sql import force_codegen_split, double, text


def uniform(key: str, seed: int, stream: str) -> str:
    """Sample uniformly from the open interval (0, 1). Differently named streams are independent."""
    salt = f"xxhash64({text(f'{seed}/{stream}')})"
    bits = f"shiftrightunsigned(xxhash64({salt}, {key}), 12)"
    return f"(({bits} + 0.5D) * {double(2.0**-52)})"


def normal(key: str, seed: int, stream: str) -> str:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = f"sqrt(-2 * ln({uniform(key, seed, f'{stream}/radius')}))"
    return force_codegen_split(
        f"{radius} * cos(2 * pi() * {uniform(key, seed, f'{stream}/angle')})"
    )
