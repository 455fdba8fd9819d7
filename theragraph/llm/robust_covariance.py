"""Minimum covariance determinant (MCD) estimation for many strata at once, using built-in Spark functions.

The estimate is the mean and covariance of the subset, covering a given fraction of a stratum's points, that minimizes
the covariance determinant. It is found by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select the
points closest to the current estimate and refit. Two deterministic initializations are tried: the classical estimate
and a diagonal covariance centered on the medians. Variance floors keep the matrix nonsingular when a feature is
nearly constant.

Each step is one aggregation. Points are aggregated into narrow distance buckets (`shell`), the closest buckets are
selected, and the boundary bucket is weighted proportionally. This avoids sorting or collecting a stratum and needs no
tie-breaking. A model is a row of means `m<i>` and the Cholesky factor `l<i>_<j>` of its covariance; points have
coordinates `x<i>`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, explode, expr, least, lit

from theragraph.llm.numerics import bisect, chi_square_cdf
from theragraph.operators.joins import lookup
from theragraph.operators.ranking import top_k_per_group
from theragraph.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Buckets per unit of log squared distance. All points closer than _INNERMOST fall into the same bucket.
_SHELL_DENSITY = 16
_INNERMOST = 1e-4
_MIN_IMPROVEMENT = 1e-3
_REWEIGHTED_SHARE = 0.975
_MODELS_PER_FILE = 2000
_RUN_KEYS = ("stratum", "start")


def distance_quantile(probability: float, n_dims: int) -> float:
    """Return the `probability` quantile of the squared Mahalanobis distance under a normal distribution."""
    return bisect(
        lambda distance: chi_square_cdf(distance, n_dims) >= probability,
        0,
        100 + 10 * n_dims,
    )


def fit_mcd(
    points: DataFrame, min_stds: Sequence[float], support_fraction: float = 0.75
) -> DataFrame:
    """Fit one model per `stratum` of the materialized `points`. `min_stds` are minimum standard deviations.

    C-steps run until no determinant decreases. The better of the two runs is then refitted on all of its inliers. This
    standard reweighting step recovers the statistical efficiency lost to trimming.
    """
    if not 0.5 <= support_fraction <= 1:
        raise ValueError("the support must lie between a half and all of the points")
    n_dims = len(min_stds)
    models, n_models = materialize_with_count(_starts(points, min_stds))
    n_files = n_models // _MODELS_PER_FILE + 1
    n_improving = n_models
    while n_improving:
        updated = _run_concentration_step(
            with_distances(points, models, n_dims), min_stds, support_fraction
        ).coalesce(n_files)
        models, n_improving = materialize_with_metric(
            updated, expr(f"count_if(log_det < to_beat - {_MIN_IMPROVEMENT})")
        )

    best = materialize(
        top_k_per_group(
            models, ["stratum"], [F.round("log_det", 9), "start"], 1
        ).coalesce(n_files)
    )
    is_inlier = col("distance") <= distance_quantile(_REWEIGHTED_SHARE, n_dims)
    moments = (
        with_distances(points, best, n_dims)
        .filter(is_inlier)
        .groupBy("stratum")
        .agg(*_moment_sums(n_dims))
    )
    return materialize(
        _estimate(moments, ["stratum"], min_stds, _REWEIGHTED_SHARE).coalesce(n_files)
    )


def with_distances(
    points: DataFrame, models: DataFrame, n_dims: int, how: str = "inner"
) -> DataFrame:
    """Join `n_dims`-dimensional points to their stratum's models and add the squared Mahalanobis `distance`."""
    whitened = [
        f"(x{i} - m{i}{''.join(f' - l{i}_{j} * z{j}' for j in range(i))}) / l{i}_{i} as z{i}"
        for i in range(n_dims)
    ]
    distance = " + ".join(f"z{i} * z{i}" for i in range(n_dims))
    return lookup(points, models, "stratum", how).selectExpr(
        "*", *whitened, f"{distance} as distance"
    )


def _lower_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_dims) for j in range(i + 1)]


def _moment_terms(n_dims: int) -> dict[str, str]:
    """Return the SQL expressions to sum for the mean and covariance, keyed by output column name."""
    products = {f"s{i}_{j}": f"x{i} * x{j}" for i, j in _lower_triangle_indices(n_dims)}
    return {"n": "1D"} | {f"s{i}": f"x{i}" for i in range(n_dims)} | products


def _moment_sums(n_dims: int) -> list[Column]:
    return [
        expr(f"sum({term}) as {name}") for name, term in _moment_terms(n_dims).items()
    ]


def _starts(points: DataFrame, min_stds: Sequence[float]) -> DataFrame:
    n_dims = len(min_stds)
    # An exact median stores a count per distinct value, so round first to keep the cardinality low.
    bin_widths = [min_std / 4 for min_std in min_stds]
    medians = [
        expr(f"median(rint(x{i} / {width}D)) * {width}D as median{i}")
        for i, width in enumerate(bin_widths)
    ]
    summary = (
        points.groupBy("stratum")
        .agg(*_moment_sums(n_dims), *medians)
        .withColumn("to_beat", lit(math.inf))
    )
    # The second initialization uses the moments of one point at the medians, so its covariance is just the floors.
    initial_moments = {
        name: expr(f"if(start = 0, {name}, {term.replace('x', 'median')})")
        for name, term in _moment_terms(n_dims).items()
    }
    runs = summary.withColumn("start", explode(array(lit(0), lit(1)))).withColumns(
        initial_moments
    )
    return _estimate(runs, [*_RUN_KEYS, "to_beat"], min_stds, 1)


def _run_concentration_step(
    scored: DataFrame, min_stds: Sequence[float], support_fraction: float
) -> DataFrame:
    """Run one C-step. `to_beat` is the lowest log determinant from the run's previous iterations."""
    n_dims = len(min_stds)
    bucket = expr(
        f"floor(ln(greatest(distance, {_INNERMOST}D)) * {_SHELL_DENSITY}) as shell"
    )
    # An initial estimate is not the covariance of a selected subset, so its determinant is ignored.
    best_log_det = expr(
        "min(if(to_beat = double('inf'), 1e300, least(to_beat, log_det))) as to_beat"
    )
    buckets = scored.groupBy(*_RUN_KEYS, bucket).agg(
        *_moment_sums(n_dims), best_log_det
    )

    run_window = Window.partitionBy(*_RUN_KEYS)
    n_closer = F.sum("n").over(run_window.orderBy("shell")) - col("n")
    n_support = ceil(F.sum("n").over(run_window) * support_fraction)
    selected = buckets.withColumn(
        "part", least((n_support - n_closer) / col("n"), lit(1.0))
    ).filter("part > 0")
    weighted_sums = [
        expr(f"sum(part * {name}) as {name}") for name in _moment_terms(n_dims)
    ]
    moments = selected.groupBy(*_RUN_KEYS).agg(
        *weighted_sums, F.min("to_beat").alias("to_beat")
    )
    return _estimate(moments, [*_RUN_KEYS, "to_beat"], min_stds, support_fraction)


def _estimate(
    moments: DataFrame, keys: Sequence[str], min_stds: Sequence[float], fraction: float
) -> DataFrame:
    """Build models from the moments of the central `fraction` of points, with a consistency correction for trimming."""
    n_dims = len(min_stds)
    correction = fraction / chi_square_cdf(
        distance_quantile(fraction, n_dims), n_dims + 2
    )
    terms = {f"m{i}": f"s{i} / n" for i in range(n_dims)}
    for i, j in _lower_triangle_indices(n_dims):
        residual = f"{correction}D * (s{i}_{j} / n - m{i} * m{j})" + "".join(
            f" - l{i}_{k} * l{j}_{k}" for k in range(j)
        )
        terms[f"l{i}_{j}"] = (
            f"sqrt({residual} + {min_stds[i] ** 2}D)"
            if i == j
            else f"({residual}) / l{j}_{j}"
        )
    terms["log_det"] = f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in range(n_dims))})"
    return moments.selectExpr(
        *keys, *(f"{term} as {name}" for name, term in terms.items())
    )
