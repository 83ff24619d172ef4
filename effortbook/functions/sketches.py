"""Approximate distinct counts using fixed-size, mergeable HyperLogLog (HLL) sketches."""

# 2^14 registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(*columns: str) -> str:
    """Aggregate `columns` into an HLL sketch, skipping rows with any null. Hashing first ensures `''` is counted."""
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return f"hll_sketch_agg(IF({all_not_null}, xxhash64({', '.join(columns)}), NULL), {_LOG2_REGISTERS})"


def distinct_estimate(sketch: str) -> str:
    """Merge HLL sketches in an aggregation and estimate their combined distinct count."""
    return f"hll_sketch_estimate(hll_union_agg({sketch}))"
