"""Per-group minimum covariance determinant (MCD) estimation in Spark SQL.

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen: select the fraction of a group
closest to the current estimate, then refit on that subset. Each step aggregates moments by distance
bin, so no task has to hold or sort an entire group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from effortbook.functions.sql import exprs
from effortbook.llm.chi_square import chi_square_cdf, chi_square_quantile
from effortbook.operators.joins import lookup, union_by_name
from effortbook.workspace import write_through

# Adjacent bins differ by about 3% in squared distance.
_BINS_PER_E_FOLD = 32

# Precision of the initial medians, as a fraction of each axis's minimum standard deviation.
_MEDIAN_PRECISION = 1 / 16

# A group has converged once a step reduces its log-determinant by less than this.
_TOLERANCE = 0.01
_MAX_STEPS = 30


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i + 1)]


def squared_distance(dimensions: int) -> str:
    """Return a SQL expression for the squared Mahalanobis distance of `x` from `centre`, given the `inverse` covariance."""
    deltas = [f"(x[{i}] - centre[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 + (i != j)}D * inverse[{i * dimensions + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in _lower_triangle_indices(dimensions)
    )
    return " + ".join(terms)


def _invert_matrix(matrix: str, size: int) -> str:
    """Return a SQL struct of the `inverse` and `log_det` of a positive definite `matrix`, using Gauss-Jordan elimination."""
    pivot = f"m.inverse[k * {size + 1}]"
    row = f"int(cell / {size})"
    column = f"cell % {size}"
    updated = f"""CASE
        WHEN {row} = k THEN IF({column} = k, 1D, value) / {pivot}
        WHEN {column} = k THEN -value / {pivot}
        ELSE value - m.inverse[{row} * {size} + k] * m.inverse[k * {size} + {column}] / {pivot} END"""
    step = f"struct(transform(m.inverse, (value, cell) -> {updated}) AS inverse, m.log_det + ln({pivot}) AS log_det)"
    return f"aggregate(sequence(0, {size - 1}), struct({matrix} AS inverse, 0D AS log_det), (m, k) -> {step})"


def _estimate_medians(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Return each scope's `size` and median `centre`, using histograms so the result is independent of partitioning."""
    bin_widths = [min_stddev * _MEDIAN_PRECISION for min_stddev in min_stddevs]
    rounded = ", ".join(
        f"rint(x[{i}] / {width}D) * {width}D" for i, width in enumerate(bin_widths)
    )
    values = points.selectExpr(
        "scope", f"posexplode(array({rounded})) AS (axis, value)"
    )
    histograms = values.groupBy(*values.columns).count()
    cumulative = histograms.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY scope, axis ORDER BY value) AS so_far",
        "sum(count) OVER (PARTITION BY scope, axis) AS size",
    )
    medians = ", ".join(
        f"min(value) FILTER (WHERE axis = {i})" for i in range(len(min_stddevs))
    )
    return (
        cumulative.where("2 * so_far >= size")
        .groupBy("scope", "size")
        .agg(*exprs(f"array({medians}) AS centre"))
    )


def _run_concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    min_stddevs: Sequence[float],
    support: float,
) -> DataFrame:
    """Run one C-step. The bin that straddles the `support` cutoff gets a fractional weight."""
    axes = range(len(min_stddevs))
    pairs = _lower_triangle_indices(len(min_stddevs))
    moments = {f"m{i}": f"x[{i}]" for i in axes} | {
        f"c{i}_{j}": f"x[{i}] * x[{j}]" for i, j in pairs
    }
    bins = (
        lookup(
            points,
            estimates.selectExpr(
                "scope", "size", "centre", "inverse", "log_det AS before"
            ),
            ["scope"],
        )
        .selectExpr(
            "*",
            f"floor({_BINS_PER_E_FOLD} * log1p({squared_distance(len(min_stddevs))})) AS bin",
        )
        .groupBy("scope", "size", "before", "bin")
        .agg(
            *exprs(
                "count(*) AS n",
                *(f"sum({product}) AS {name}" for name, product in moments.items()),
            )
        )
    )
    preceding_count = "sum(n) OVER (PARTITION BY scope ORDER BY bin) - n"
    weighted_bins = bins.selectExpr(
        "*",
        f"greatest(0, least(1, ({support}D * size - ({preceding_count})) / n)) AS weight",
    )
    means = weighted_bins.groupBy("scope", "size", "before").agg(
        *exprs(
            *(
                f"sum(weight * {name}) / ({support}D * size) AS {name}"
                for name in moments
            )
        )
    )

    # Consistency correction: truncating a normal distribution shrinks its covariance by a known factor.
    correction = support / chi_square_cdf(
        chi_square_quantile(support, len(min_stddevs)), len(min_stddevs) + 2
    )
    covariance = ", ".join(
        f"{correction}D * (c{max(i, j)}_{min(i, j)} - m{i} * m{j}) + {(i == j) * min_stddevs[i] ** 2}D"
        for i in axes
        for j in axes
    )
    centre = ", ".join(f"m{i}" for i in axes)
    inverted = _invert_matrix(f"array({covariance})", len(min_stddevs))
    return means.selectExpr(
        "scope",
        "size",
        "before",
        f"array({centre}) AS centre",
        f"inline(array({inverted}))",
    )


def fit_robust_covariance(
    points: DataFrame, min_stddevs: Sequence[float], support: float, min_points: int
) -> DataFrame:
    """Estimate the `centre` and `inverse` covariance of each `scope` with at least `min_points` materialized vectors `x`.

    Starting from the medians, the fit selects the most concentrated `support` fraction of the points. The
    squared `min_stddevs` are added to the diagonal as regularization, so an axis with zero variance in that
    subset causes neither a singular matrix nor huge distances for small deviations.
    Converged scopes are excluded from later steps, so each estimate is independent of the other scopes.
    """
    axes = range(len(min_stddevs))
    diagonal = ", ".join(
        f"{(i == j) / min_stddevs[i] ** 2}D" for i in axes for j in axes
    )
    initial = _estimate_medians(points, min_stddevs).selectExpr(
        "*", f"array({diagonal}) AS inverse", "double('inf') AS log_det"
    )
    active = write_through(initial.where(f"size >= {min_points}"))
    converged = []
    for _ in range(_MAX_STEPS):
        estimates = write_through(
            _run_concentration_step(points, active, min_stddevs, support)
        )
        converged.append(estimates.where(f"before - log_det < {_TOLERANCE}"))
        active = estimates.where(f"before - log_det >= {_TOLERANCE}")
        if active.isEmpty():
            break
    return union_by_name(active, *converged).select("scope", "centre", "inverse")
