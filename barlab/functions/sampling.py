"""Deterministic, hash-based assignment of symbols to test sets and folds.

Assignment depends only on the symbol and the seed, so unlike a random split it is stable across
task retries, repartitioning and the addition of new symbols.
"""

from barlab.defaults import SPLIT_SEED, TEST_FRACTION
from barlab.functions.formulas import double_literal


def _uniform_hash(seed: int) -> str:
    """Map the symbol to [0, 1) using the first 32 bits of its seeded MD5 hash."""
    hex_prefix = f"substring(md5(concat('{seed:d}:', symbol)), 1, 8)"
    return f"(CAST(conv({hex_prefix}, 16, 10) AS BIGINT) / {double_literal(2**32)})"


def is_held_out(test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> str:
    """Build a predicate that selects about ``test_fraction`` of all symbols for the test set."""
    return f"({_uniform_hash(seed)} < {double_literal(test_fraction)})"


def assign_fold(n_folds: int, seed: int = SPLIT_SEED) -> str:
    """Compute the symbol's zero-based fold. Fold 0 is the test set for a fraction of ``1 / n_folds``."""
    return f"CAST(floor({n_folds:d} * {_uniform_hash(seed)}) AS INT)"
