"""Fixed-point similarities (integer millionths), so that sums and ties don't depend on summation order."""

from playshelf.kernels.arrays import ROUNDING_OFFSET, MILLION


def to_millionths_sql(value: str) -> str:
    """Return SQL that converts a non-negative double to integer millionths, rounding half up."""
    return f"floor(({value}) * {MILLION} + {ROUNDING_OFFSET}D)"


def from_millionths_sql(value: str) -> str:
    """Return SQL that converts integer millionths to a double."""
    return f"(({value}) / {MILLION}D)"
