"""The hypergeometric test."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    exp,
    explode,
    expr,
    factorial,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    when,
)

_LARGEST_EXACT_FACTORIAL = 20
_HALF_LOG_TWO_PI = 0.5 * math.log(2 * math.pi)


class HypergeometricParams(NamedTuple):
    """Hypergeometric parameters: the column names for the draw and marked item counts, and the population size."""

    draws: str
    marked: str
    population: int

    @property
    def fewest_hits(self) -> Column:
        return greatest(col(self.draws) + col(self.marked) - self.population, lit(0))

    @property
    def most_hits(self) -> Column:
        return least(self.draws, self.marked)

    @property
    def mean(self) -> Column:
        return col(self.marked) / self.population * col(self.draws)

    @property
    def variance(self) -> Column:
        finite_population_correction = (self.population - col(self.draws)) / max(
            self.population - 1, 1
        )
        return (
            self.mean
            * (1 - col(self.marked) / self.population)
            * finite_population_correction
        )


def with_overlap_p_value(
    df: DataFrame, hits: str, draws: str, marked: str, population: int
) -> DataFrame:
    """Add `p_value`: the probability of drawing at least `hits` marked items without replacement.

    The first tail term is computed with Stirling's series and later terms by recurrence. Terms are kept in
    log space to avoid underflow when the tail starts with very small terms.
    """
    k, n, m = (col(name).cast("double") for name in (hits, draws, marked))
    total = lit(float(population))
    first_term = _hypergeometric_log_pmf(k, n, m, total)
    # Terms further than `cutoff` from the largest one are below the precision of the sum.
    mean = n * m / total
    cutoff = 12 * sqrt(mean) + 40
    max_hits = least(col(draws), col(marked), ceil(greatest(k, mean) + cutoff))

    def add_term(acc: Column, i: Column) -> Column:
        ratio = (m - i) * (n - i) / ((i + 1) * (total - m - n + i + 1))
        return _tail_state(
            acc["log_term"] + log(ratio), acc["total"] + exp(acc["log_term"])
        )

    initial_state = _tail_state(col("_first_term"), lit(0.0))
    tail = aggregate(sequence(col(hits), max_hits), initial_state, add_term)["total"]
    p_value = when(k < mean - cutoff, 1.0).otherwise(least(tail, lit(1.0)))
    return (
        df.withColumn("_first_term", first_term)
        .withColumn("p_value", p_value)
        .drop("_first_term")
    )


def summed_overlap_p_values(
    df: DataFrame, hits: str, first: HypergeometricParams, second: HypergeometricParams
) -> DataFrame:
    """Add `p_value`: the probability that two hypergeometric variables sum to at least `hits`.

    Rows must be distinct and `hits` must be attainable. The sum runs over the values of the first variable. Its last
    term covers all values that reach `hits` regardless of the second variable.
    """
    lower_bound = greatest(first.fewest_hits, col(hits) - second.most_hits)
    upper_bound = greatest(
        first.fewest_hits, least(first.most_hits, col(hits) - second.fewest_hits)
    )
    splits = df.withColumn("_own", explode(sequence(lower_bound, upper_bound)))
    splits = splits.withColumn(
        "_rest", greatest(col(hits) - col("_own"), second.fewest_hits)
    )

    counts = (col(name).cast("double") for name in ("_own", first.draws, first.marked))
    pmf = exp(_hypergeometric_log_pmf(*counts, lit(float(first.population))))
    probability = when(col("_own") == upper_bound, col("p_value")).otherwise(pmf)
    weighted = with_overlap_p_value(splits, "_own", *first).withColumn(
        "_chance", probability
    )
    terms = with_overlap_p_value(weighted, "_rest", *second)
    return terms.groupBy(*df.columns).agg(
        expr("least(sum(_chance * p_value), 1D) as p_value")
    )


def _hypergeometric_log_pmf(k: Column, n: Column, m: Column, total: Column) -> Column:
    """Return the log probability that n draws contain exactly k of m marked items."""
    return (
        _log_falling_factorial(n, k)
        - _log_falling_factorial(k, k)
        + _log_falling_factorial(m, k)
        + _log_falling_factorial(total - m, n - k)
        - _log_falling_factorial(total, n)
    )


def _tail_state(log_term: Column, total: Column) -> Column:
    return struct(log_term.alias("log_term"), total.alias("total"))


def _log_falling_factorial(n: Column, k: Column) -> Column:
    """Compute ln(n! / (n - k)!), avoiding catastrophic cancellation between the two large logarithms."""
    n_minus_k = n - k
    leading_term = k * log1p(n) - (n_minus_k + 0.5) * log1p(-k / (n + 1)) - k
    return leading_term + _stirling_error(n) - _stirling_error(n_minus_k)


def _stirling_error(n: Column) -> Column:
    """Return the error term of Stirling's approximation to ln(gamma(n + 1))."""
    z = n + 1
    exact = log(factorial(n.cast("int"))) - (n + 0.5) * log(z) + z - _HALF_LOG_TWO_PI
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    return when(n <= _LARGEST_EXACT_FACTORIAL, exact).otherwise(series)
