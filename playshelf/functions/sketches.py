"""Mergeable sketches for approximate distinct counts."""

# 2^14 registers give a standard error under 1% in at most 16 KB. Small sets use far less memory and are exact.
HLL_PRECISION = 14


def hll_sketch_sql(value: str) -> str:
    """Return SQL that aggregates the non-null values into a HyperLogLog sketch."""
    return f"hll_sketch_agg({value}, {HLL_PRECISION})"
