"""Iterative algorithms on undirected graphs, given as tables of links.

A link has two different ends, ``node_a`` and ``node_b``, and for the weighted algorithms a
positive ``weight``. Nodes and links stay distributed throughout: each step is joins and
aggregations, ends in the shared folder, and hands the loop only a few numbers.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.joins import join_totals
from hirelake.sources.scratch import (
    checkpoint,
    materialize_with_count,
    materialize,
    materialize_with_metric,
)

# PageRank broadcasts two numbers per node up to this many nodes, and shuffles them beyond.
MAX_BROADCAST_NODES = 2_000_000


class ConvergenceError(RuntimeError):
    """An iteration did not reach its tolerance within the allowed number of steps."""


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with its ``component``: the least node that it is connected to.

    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014). The links never grow
    in number, and a chain shrinks to a star in about as many steps as its length has bits.
    """
    links = checkpoint(
        links.selectExpr(
            "greatest(node_a, node_b) AS high", "least(node_a, node_b) AS low"
        )
    )
    moved = True
    while moved:
        links, moved = materialize_with_metric(
            checkpoint, _small_star(_large_star(links)), F.bool_or("moved")
        )
    return links.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Move the low end of every link on to its own least neighbour."""
    least = (
        links.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return join_totals(links, least, "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and all its lesser neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return (
        join_totals(links, least, "high")
        .selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def pagerank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_steps: int = 200,
) -> DataFrame:
    """Each ``node`` with its number of ``partners`` and its weighted PageRank ``score``.

    Scores add up to 1, and each is within the relative ``tolerance`` of its true value.

    On an undirected graph, the scores divided by the nodes' total weights solve a symmetric
    linear system. Conjugate gradients solve it in a third of the passes over the links that
    repeated averaging takes; in the form of Chronopoulos and Gear (1989), a step is one job.
    """
    arcs = _to_directed_edges(materialize(links))
    nodes, node_count = materialize_with_count(
        materialize, _degrees(arcs).withColumn("id", F.monotonically_increasing_id())
    )
    arcs = materialize(
        arcs.join(nodes.select("node", "id"), "node")
        .join(nodes.selectExpr("node AS neighbour", "id AS neighbour_id"), "neighbour")
        .select("id", "neighbour_id", "weight")
    )
    # Scaled so that every node's equation has 1 on its right-hand side. The solution moves along
    # `heading`, and `effect` is what one unit of that takes off the residual.
    state = nodes.selectExpr(
        "id",
        "degree",
        "0D AS solution",
        "1 / degree AS residual",
        "0D AS heading",
        "0D AS effect",
    )
    progress = F.expr(
        """struct(sum(degree * residual * residual), sum(degree * residual * image),
                  coalesce(max(abs(degree * residual)), 0D))"""
    )
    previous_norm = step = float("inf")
    for _ in range(max_steps):
        stepped = _apply_pagerank_operator(
            state, arcs, damping, node_count <= MAX_BROADCAST_NODES
        )
        state, (norm, energy, error) = materialize_with_metric(
            checkpoint, stepped, progress
        )
        if error <= tolerance:
            score = F.expr("degree * solution") * (1 - damping) / node_count
            scores = state.select("id", score.alias("score"))
            return nodes.join(scores, "id").select("node", "partners", "score")
        carry = norm / previous_norm
        step = norm / (energy - carry * norm / step)
        previous_norm = norm
        heading = f"(residual + {carry}D * heading)"
        effect = f"(image + {carry}D * effect)"
        state = state.selectExpr(
            "id",
            "degree",
            f"solution + {step}D * {heading} AS solution",
            f"residual - {step}D * {effect} AS residual",
            f"{heading} AS heading",
            f"{effect} AS effect",
        )
    raise ConvergenceError(
        f"PageRank is not within {tolerance} after {max_steps} steps"
    )


def _apply_pagerank_operator(
    state: DataFrame, arcs: DataFrame, damping: float, is_small: bool
) -> DataFrame:
    """Add ``image``: the residual less the damped, weighted mean of its neighbours' residuals."""
    residuals = state.selectExpr("id AS neighbour_id", "residual")
    reached = arcs.join(
        F.broadcast(residuals) if is_small else residuals, "neighbour_id"
    )
    inflow = reached.selectExpr("id", "weight * residual AS inflow")
    # A node's own row goes through the same aggregation as its inflow, which saves a join.
    parts = state.unionByName(inflow, allowMissingColumns=True)
    return (
        parts.groupBy("id")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in parts.columns[1:]))
        .selectExpr("*", f"residual - {damping}D * inflow / degree AS image")
    )


def communities(links: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Each ``node`` with its total link weight as ``degree``, and its ``community``.

    Nodes move, all at once, to the neighbouring community that raises modularity most. So that
    neighbours do not swap places for ever, steps alternate between allowing only moves to
    heavier and only moves to lighter communities. The best division seen is returned once two
    steps in a row gain less than ``min_gain``. A community is named after its least node, and the
    same links always give the same result.
    """
    arcs = materialize(_to_directed_edges(links))
    state, total = materialize_with_metric(
        materialize,
        _degrees(arcs).selectExpr(
            "node", "degree", "node AS community", "node AS destination"
        ),
        F.sum("degree"),
    )
    # A decimal sum does not depend on the order in which tasks finish.
    modularity = F.coalesce(
        F.sum(F.col("contribution").cast("decimal(28,20)")), F.lit(0)
    )
    best = state
    best_modularity = Decimal(-1)
    stalled = 0
    to_heavier = True
    while stalled < 2:
        division = state.selectExpr("node", "degree", "destination AS community")
        moves = _find_best_moves(division, arcs, total, to_heavier)
        state, reached = materialize_with_metric(materialize, moves, modularity)
        stalled = 0 if reached - best_modularity >= min_gain else stalled + 1
        if reached > best_modularity:
            best, best_modularity = state, reached
        to_heavier = not to_heavier
    names = best.groupBy("community").agg(F.min("node").alias("name"))
    return join_totals(best, names, "community").selectExpr(
        "node", "name AS community", "degree"
    )


def _find_best_moves(
    division: DataFrame, arcs: DataFrame, total: int, to_heavier: bool
) -> DataFrame:
    """Per node, its ``contribution`` to the division's modularity and its best ``destination``.

    A node's *surplus* with a community is the weight of its links into it, less what the
    community's volume (its members' total degree) would give by chance.
    """
    volumes = division.groupBy("community").agg(F.sum("degree").alias("volume"))
    placed = join_totals(division, volumes, "community").selectExpr(
        "node", "degree", "struct(volume, community) AS home"
    )
    pulls = (
        arcs.join(placed.selectExpr("node AS neighbour", "home AS other"), "neighbour")
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
        .join(placed, "node")
    )
    home = F.col("home")
    other = F.col("other")
    weight = F.col("weight")
    share = F.col("degree") / F.lit(total)
    allowed = other > home if to_heavier else other < home
    option = F.struct(
        (weight - share * other.volume).alias("surplus"), other.community.alias("to")
    )
    best = F.max(F.when(allowed, option))
    surplus = F.sum(F.when(other == home, weight).otherwise(0)) - share * home.volume
    is_better = best.surplus > surplus + share * F.col("degree")
    return (
        pulls.groupBy("node", "degree", "home")
        .agg(
            (surplus / F.lit(total)).alias("contribution"),
            F.when(is_better, best.to).otherwise(home.community).alias("destination"),
        )
        .select("node", "degree", "home.community", "contribution", "destination")
    )


def _to_directed_edges(links: DataFrame) -> DataFrame:
    ends = "stack(2, node_a, node_b, node_b, node_a) AS (node, neighbour)"
    return links.selectExpr(ends, "weight")


def _degrees(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("node").agg(
        F.count("*").alias("partners"), F.sum("weight").alias("degree")
    )
