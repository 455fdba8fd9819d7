"""Random walk algorithms: PageRank and random walk with restart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from theragraph.algorithms.network import Network, send
from theragraph.operators.degrees import with_count
from theragraph.operators.filters import union_all
from theragraph.operators.joins import fan_out, semi_join, lookup
from theragraph.sources.workspace import (
    IterationWorkspace,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# A multiple of the cycle lengths 2, 3 and 6, so mass on such cycles returns to its start after each pass.
_STEPS_PER_PASS = 6
_PASSES_PER_EXTRAPOLATION = 5

_TARGET_WORD = "target div 64 as word"
_TARGET_BIT = "shiftleft(1L, int(target % 64))"


def pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return PageRank as `(vertex, score)`, with each score's relative error within a few times `tolerance`.

    A walk starts at every vertex and runs until it would teleport. The scores are the expected visit counts,
    normalized to sum to 1. Dangling vertices therefore need no special handling, and are filled in by one final
    step. A self-loop only multiplies the visits to its vertex, so it is applied in closed form.
    """
    self_loops = network.links.filter("src = dst").selectExpr(
        "src", f"1 / (1 - {damping}D / src_degree) as returns"
    )
    transitions = lookup(
        network.links.filter("src != dst"), self_loops, "src", "left"
    ).selectExpr(
        "src",
        "dst",
        "dst_degree",
        f"coalesce(returns, 1) * {damping}D / src_degree as share",
    )
    mass = _propagate_mass(
        network.vertices.filter("degree > 0"),
        transitions.filter("dst_degree > 0"),
        damping,
        tolerance,
    )
    arrivals = (
        send(transitions, mass)
        .groupBy("vertex")
        .agg(expr("sum(share * arrivals) as arrivals"))
    )
    visits = (
        network.vertices.join(arrivals, "vertex", "left")
        .join(self_loops.withColumnRenamed("src", "vertex"), "vertex", "left")
        .selectExpr(
            "vertex", "(1 + coalesce(arrivals, 0)) * coalesce(returns, 1) as visits"
        )
    )
    visits, total = materialize_with_metric(visits, F.sum("visits"))
    return visits.select("vertex", (col("visits") / lit(total)).alias("score"))


def random_walk_with_restart(
    network: Network, seeds: DataFrame, restart_prob: float, tolerance: float
) -> DataFrame:
    """Return `(owner, vertex, score)`: the stationary distribution of each owner's random walk.

    The walk restarts at one of its owner's `(owner, vertex)` seeds with probability `restart_prob`, and otherwise
    moves to a neighbour in the undirected network. Scores are underestimated by less than `tolerance`; omitted
    scores are 0.

    An owner's scores are the average of its single-seed scores, which are computed once for all owners.
    """
    min_score = tolerance / 5
    seed_scores = _single_seed_scores(
        network, restart_prob, tolerance - min_score
    ).filter(col("share") >= min_score)
    seeds_with_count = with_count(seeds, "owner", "seed_count")
    grouped = fan_out(seed_scores, seeds_with_count, "vertex").groupBy(
        "owner", col("target").alias("vertex")
    )
    return grouped.agg(expr("sum(share / seed_count) as score"))


def _propagate_mass(
    vertices: DataFrame, transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return `(vertex, arrivals)`, including the initial mass.

    A vertex becomes inactive once its residual mass (`moving`) is within `tolerance`.
    """
    # Each vertex also sends its running total to itself, so that a step needs only one join.
    outgoing = transitions.selectExpr("src", "dst", "share", "0 as stays")
    self_loops = vertices.selectExpr(
        "vertex as src", "vertex as dst", "0D as share", "1 as stays"
    )
    transitions = materialize(outgoing.unionByName(self_loops))
    agg_exprs = [
        expr("sum(stays * (arrivals + moving)) as arrivals"),
        expr("sum(share * moving) as moving"),
    ]
    is_active = F.abs("moving") > tolerance

    partial_sums: list[DataFrame] = []
    residuals = vertices.selectExpr("vertex", "1D as moving")
    active = True
    while active:
        state = residuals.withColumn("arrivals", lit(0.0))
        for _ in range(_STEPS_PER_PASS):
            state = send(transitions, state).groupBy("vertex").agg(*agg_exprs)
        if (len(partial_sums) + 1) % _PASSES_PER_EXTRAPOLATION == 0:
            state = _extrapolate(residuals, state, damping**_STEPS_PER_PASS)
        state, active = materialize_with_metric(state, count_if(is_active))
        if active and not partial_sums:
            # Mass started at every vertex, so a vertex with no residual now will never receive any again.
            transitions = materialize(
                semi_join(
                    transitions,
                    state.filter("moving > 0").selectExpr("vertex as src"),
                    "src",
                )
            )
        partial_sums.append(state)
        residuals = state.filter(is_active).select("vertex", "moving")
    return (
        union_all(partial_sums)
        .groupBy("vertex")
        .agg(F.sum("arrivals").alias("arrivals"))
    )


def _extrapolate(residuals: DataFrame, state: DataFrame, decay: float) -> DataFrame:
    """Accelerate convergence by assuming that every later pass repeats this one, scaled down by `decay`.

    This is exact for mass trapped in short cycles, which is the slowest to converge (Haveliwala et al., 2003).
    Elsewhere it introduces an error, which stays in `moving` and is corrected by later passes.
    """
    return state.join(residuals.toDF("vertex", "started"), "vertex", "left").selectExpr(
        "vertex",
        f"arrivals / {1 - decay}D as arrivals",
        f"(moving - {decay}D * coalesce(started, 0)) / {1 - decay}D as moving",
    )


def _single_seed_scores(
    network: Network, restart_prob: float, tolerance: float
) -> DataFrame:
    """Return `(vertex, target, share)`: the personalized PageRank of `target` for a walk that restarts at `vertex`.

    Uses reverse push from every target (Andersen et al., 2007). In that direction, the residual threshold
    bounds the error regardless of degree, and each vertex pushes for a bounded number of targets.
    The cost is therefore linear in the number of links, even around hubs.

    Iterations store only the mass each vertex has sent so far. The far more numerous received amounts are derived.
    """
    adjacency = network.links.selectExpr("src as vertex", "dst", "dst_degree")
    should_push = f"received - sent > {tolerance / (1 - restart_prob)}D"

    def compute_balances(senders: DataFrame) -> DataFrame:
        pushed = fan_out(senders, adjacency, "vertex").selectExpr(
            "target",
            "dst as vertex",
            f"sent * ({1 - restart_prob}D / dst_degree) as received",
            "0D as sent",
        )
        initial = senders.selectExpr(
            "target", "vertex", "if(target = vertex, 1D, 0D) as received", "sent"
        )
        return (
            initial.unionByName(pushed)
            .groupBy("target", "vertex")
            .sum("received", "sent")
            .toDF(*initial.columns)
        )

    senders = network.vertices.selectExpr("vertex as target", "vertex", "1D as sent")
    workspace = IterationWorkspace(adjacency.sparkSession)
    converged = []
    pending = True
    while pending:
        with workspace.next():
            flagged = (
                compute_balances(senders)
                .withColumn("pushes", expr(should_push))
                .filter("pushes or sent > 0")
            )
            state = materialize(
                flagged.selectExpr(
                    "target", "vertex", "if(pushes, received, sent) as sent", "pushes"
                )
            )
            # A bitmap with one bit per target is small enough to broadcast.
            bitmap = (
                state.filter("pushes")
                .groupBy(expr(_TARGET_WORD))
                .agg(expr(f"bit_or({_TARGET_BIT}) as bits"))
            )
            active_bitmap, pending = materialize_with_count(bitmap)
        with_bitmap = lookup(
            state.selectExpr("*", _TARGET_WORD), active_bitmap, "word", "left"
        )
        is_active = expr(f"(coalesce(bits, 0) & {_TARGET_BIT}) != 0")
        converged.append(
            materialize(with_bitmap.filter(~is_active).select(*senders.columns))
        )
        senders = with_bitmap.filter(is_active).select(*senders.columns)
    return compute_balances(union_all(converged)).selectExpr(
        "vertex", "target", f"{restart_prob}D * received as share"
    )
