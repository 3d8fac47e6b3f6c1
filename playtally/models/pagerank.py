"""PageRank centrality over the track-to-track transition graph."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.models.tiles import EDGES_PER_TILE, TiledGraph
from playtally.operators.joins import lookup
from playtally.operators.sequences import transitions
from playtally.scratch import materialize, releasing_shuffles

STEPS_PER_CHECK = 8


def track_pagerank(
    plays: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    edges_per_task: int = EDGES_PER_TILE,
) -> DataFrame:
    """Compute the PageRank `score` and `out_degree` of every played track, using transitions as weighted edges.

    Iteration stops when every score's estimated relative error is at most `tolerance`. Edges are stored in
    tiles of up to about `edges_per_task`, so each iteration shuffles only the scores.
    """
    with releasing_shuffles(plays.sparkSession):
        tracks = materialize(plays.select("track_id").distinct())
        if tracks.isEmpty():
            return tracks.selectExpr("track_id", "0L AS out_degree", "0D AS score")
        salt = _find_collision_free_salt(tracks)
        source = F.xxhash64(salt, "track_id").alias("node")
        target = F.xxhash64(salt, "next_track_id").alias("target")
        pairs = materialize(transitions(plays).groupBy(source, target).count())
        out_degrees = pairs.groupBy("node").agg(
            F.count("*").alias("out_degree"), F.sum("count").alias("leaving")
        )
        nodes = materialize(
            tracks.select(source).join(out_degrees, "node", "left").fillna(0)
        )
        graph = TiledGraph.of(
            _incoming_edges(pairs, nodes), pairs.count() + nodes.count(), edges_per_task
        )
        ranks, total = _iterate_ranks(graph, nodes.drop("leaving"), damping, tolerance)
    scores = tracks.select("track_id", source).join(ranks, "node")
    return scores.select(
        "track_id", "out_degree", (F.col("rank") / total).alias("score")
    )


def _find_collision_free_salt(tracks: DataFrame) -> Column:
    """Return the first salt that gives every track id a unique hash."""
    for salt in map(F.lit, count()):
        if (
            tracks.groupBy(F.xxhash64(salt, "track_id"))
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            return salt


def _incoming_edges(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build edges weighted by the transition probability from `neighbor` to `node`.

    Zero-weight self-loops keep tracks without incoming edges from being dropped during iteration.
    """
    with_totals = lookup(pairs, nodes.select("node", "leaving"), "node", "inner")
    edges = with_totals.selectExpr(
        "target AS node", "node AS neighbor", "count / leaving AS weight"
    )
    return edges.union(nodes.selectExpr("node", "node", "0D"))


def _iterate_ranks(
    graph: TiledGraph, nodes: DataFrame, damping: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Run power iteration and return `nodes` with their converged `rank`, along with the sum of the ranks.

    The rank redistributed by teleportation and dangling nodes only affects the scale of the solution, so each step
    adds a constant and each convergence check rescales the ranks to match. The steps between checks run as one query.

    Rank sinks (tracks that link only to each other) converge slowest, at a rate equal to the damping factor. The
    first time they dominate the convergence rate, the ranks are extrapolated to their limit (Haveliwala et al., 2003).
    """
    decay = damping**STEPS_PER_CHECK
    teleport_mass = F.col("rank") * F.when(F.col("out_degree") == 0, 1.0).otherwise(
        1 - damping
    )
    ranks = nodes.withColumns({"rank": F.lit(1.0), "change": F.lit(float("inf"))})
    prev_change, extrapolated = float("inf"), False
    while True:
        total, mean_teleport, change = ranks.agg(
            F.sum("rank"), F.avg(teleport_mass), F.max("change")
        ).first()
        if change * decay / (1 - decay) <= tolerance:
            return ranks, total
        if not extrapolated and math.isclose(change / prev_change, decay, rel_tol=0.01):
            limit = (F.col("rank") - decay * F.col("earlier")) / (1 - decay)
            ranks = ranks.withColumn("rank", F.greatest(limit, F.lit(1 - damping)))
            extrapolated = True
            mean_teleport = ranks.agg(F.avg(teleport_mass)).first()[0]
        prev_change = change
        ranks = ranks.withColumn(
            "rank", F.col("rank") * ((1 - damping) / mean_teleport)
        )
        new_ranks = ranks.select("node", "rank")
        for _ in range(STEPS_PER_CHECK):
            new_ranks = _step(graph, new_ranks, damping)
        joined = new_ranks.selectExpr("node", "rank AS moved").join(
            ranks.hint("shuffle_hash"), "node"
        )
        update_exprs = (
            "moved AS rank",
            "rank AS earlier",
            "abs(1 - rank / moved) AS change",
        )
        ranks = materialize(joined.selectExpr(*nodes.columns, *update_exprs))


def _step(graph: TiledGraph, ranks: DataFrame, damping: float) -> DataFrame:
    contributions = graph.times(ranks.selectExpr("node", "array(rank) AS value"))
    return contributions.selectExpr(
        "node", f"{1 - damping}D + {damping}D * value[0] AS rank"
    )
