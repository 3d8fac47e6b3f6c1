"""Detect communities of tracks that are played together, using the Louvain method (Blondel et al., 2008)."""

import logging
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.models.tiles import TiledGraph, symmetrize_edges
from playtally.operators.joins import lookup
from playtally.operators.sequences import transitions
from playtally.scratch import materialize, releasing_shuffles

log = logging.getLogger(__name__)

# Each sweep skips one in this many nodes. If all moved at once, neighbours would swap communities indefinitely.
SKIP_NODE_ONE_IN = 3


@dataclass(frozen=True)
class _Graph:
    """A weighted, symmetric graph with its summary statistics.

    `size` is the edge count, `nodes` holds each node's strength (weighted degree), and `total` is the sum of all
    strengths. `modularity` is the baseline with every node in its own community.
    """

    edges: TiledGraph
    size: int
    nodes: DataFrame
    total: int
    modularity: float

    @classmethod
    def of(cls, edges: DataFrame, max_edges: int) -> "_Graph":
        """Build a graph from `edges`, merging parallel edges."""
        tiles = TiledGraph.of(edges, max_edges, whole_nodes=True)
        stripes = tiles.stripes

        def summarize(chunk):
            weights = chunk.weights.astype(np.int64)
            src_idx = chunk.owners()
            is_self_loop = chunk.nodes[src_idx] == chunk.neighbors[chunk.ends]
            return {
                "node": chunk.nodes,
                "strength": np.add.reduceat(weights, chunk.starts),
                "inside": np.add.reduceat(weights * is_self_loop, chunk.starts),
                "degree": np.bincount(src_idx),
                "readers": chunk.readers(stripes),
            }

        nodes = materialize(
            tiles.scan(
                summarize,
                "node long, strength long, inside long, degree long, readers long",
            )
        )
        sums = map(F.sum, ["degree", "strength", "inside", F.pow("strength", 2)])
        size, total, internal, sum_squares = nodes.agg(*sums).first()
        return cls(
            tiles,
            size or 0,
            nodes,
            total or 0,
            internal / total - sum_squares / total**2 if total else 0.0,
        )


def track_communities(plays: DataFrame, min_gain: float = 0.1) -> DataFrame:
    """Return each connected track's `strength`, community id (the smallest track id in it) and community size.

    Edge weights count the transitions between two tracks in either direction. Each level reassigns nodes in sweeps,
    then collapses each community into one node. Both loops stop once the relative modularity gain is at most
    `min_gain`.
    """
    endpoints = F.xxhash64("track_id"), F.xxhash64("next_track_id")
    pairs = transitions(plays).groupBy(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbor")
    )
    with releasing_shuffles(plays.sparkSession):
        edges = symmetrize_edges(materialize(pairs.agg(F.count("*").alias("weight"))))
        graph = _Graph.of(edges, edges.count())
        tracks = plays.select("track_id").distinct().withColumn("node", endpoints[0])
        members = materialize(
            tracks.join(graph.nodes.select("node", "strength"), "node")
        )
        for labels in _louvain_levels(graph, min_gain):
            relabelled = lookup(
                members, labels.select("node", "community"), "node", "inner"
            )
            members = materialize(
                relabelled.selectExpr("track_id", "strength", "community AS node")
            )

    stats = members.groupBy("node").agg(
        F.min("track_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return lookup(members, stats, "node", "inner").select(
        "track_id", "strength", "community_id", "community_size"
    )


def _louvain_levels(graph: _Graph, min_gain: float) -> list[DataFrame]:
    """Return the `community` of each `node`, per level. One level's communities are the next level's nodes."""
    levels = []
    while graph.total:
        labels = _optimize_modularity(graph, min_gain, len(levels))
        aggregated = _Graph.of(
            _aggregate_community_edges(graph.edges, labels), graph.size
        )
        gain = aggregated.modularity - graph.modularity
        if gain > 0:
            levels.append(labels)
        if gain <= min_gain * abs(aggregated.modularity):
            break
        graph = aggregated
    return levels


def _optimize_modularity(graph: _Graph, min_gain: float, level: int) -> DataFrame:
    """Sweep from singleton communities until the relative gain is at most `min_gain`, and return the best labels."""
    labels = graph.nodes.selectExpr("node", "strength", "readers", "node AS community")
    modularity, (baseline_score, proposal) = graph.modularity, _sweep(
        graph.edges, labels, graph.total, f"{level}:0"
    )
    for sweep in count(1):
        score, next_proposal = _sweep(
            graph.edges, proposal, graph.total, f"{level}:{sweep}"
        )
        gain = graph.modularity + score - baseline_score - modularity
        log.info(
            "Level %d, sweep %d: modularity %.4f, gain %.4f",
            level,
            sweep,
            modularity + gain,
            gain,
        )
        if gain <= min_gain * abs(modularity + gain):
            return proposal if gain > 0 else labels
        labels = proposal
        proposal = next_proposal
        modularity = modularity + gain


def _sweep(
    edges: TiledGraph, labels: DataFrame, total: int, seed: str
) -> tuple[float, DataFrame]:
    """Move each node that is not skipped to the community with the highest modularity gain.

    Return the modularity of the input `labels`, up to an additive constant, and the updated labels.
    """

    def find_best(chunks, nodes, values):
        communities, first_idx, codes = np.unique(
            values[:, 0], return_index=True, return_inverse=True
        )
        num_communities = len(communities)
        community_strengths = values[first_idx, 1]
        for chunk in chunks:
            src_codes, dst_codes = (
                codes[np.searchsorted(nodes, ids)]
                for ids in (chunk.nodes, chunk.neighbors)
            )
            src_idx = chunk.owners()
            offsets = np.arange(len(src_codes)) * num_communities
            strengths = np.add.reduceat(chunk.weights.astype(np.int64), chunk.starts)
            weights = chunk.weights * (
                chunk.nodes[src_idx] != chunk.neighbors[chunk.ends]
            )
            # A candidate move is a (node, community) pair. The current community is always a candidate,
            # even if it contains no neighbour.
            move_keys = np.append(
                offsets[src_idx] + dst_codes[chunk.ends], offsets + src_codes
            )
            moves, move_idx = np.unique(move_keys, return_inverse=True)
            node, code = np.divmod(moves, num_communities)
            peer_sums = community_strengths[code] - strengths[node] * (
                code == src_codes[node]
            )
            gains = np.bincount(
                move_idx[: len(src_idx)], weights, len(moves)
            ) - strengths[node] * (peer_sums / total)
            # Break ties deterministically with a tiny offset derived from the community id.
            scores = gains - communities[code] / 2.0**64 * 1e-6
            starts = np.searchsorted(moves, offsets)
            is_best = scores == np.maximum.reduceat(scores, starts)[node]
            yield {
                "node": chunk.nodes,
                "strength": strengths,
                "readers": chunk.readers(stripes),
                "own": communities[src_codes],
                "best": communities[
                    np.minimum.reduceat(
                        np.where(is_best, code, num_communities), starts
                    )
                ],
                "held": gains[move_idx[len(src_idx) :]],
            }

    stripes = edges.stripes
    totals = labels.groupBy("community").agg(
        F.sum("strength").alias("community_strength")
    )
    values = lookup(labels, totals, "community", "inner").selectExpr(
        "node", "readers", "array(community, community_strength) AS value"
    )
    scored = edges.gather(
        values,
        find_best,
        "node long, strength long, readers long, own long, best long, held double",
    )
    is_skipped = F.xxhash64("node", F.lit(seed)) % SKIP_NODE_ONE_IN == 0
    community = F.when(is_skipped, F.col("own")).otherwise(F.col("best"))
    new_labels = materialize(
        scored.withColumn("community", community).drop("own", "best")
    )
    return new_labels.agg(F.sum("held")).first()[0] / total, new_labels


def _aggregate_community_edges(edges: TiledGraph, labels: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their communities and pre-aggregate the weights within each chunk."""

    def relabel(chunks, nodes, values):
        communities, codes = np.unique(values[:, 0], return_inverse=True)
        for chunk in chunks:
            src, dst = (
                codes[np.searchsorted(nodes, ids)]
                for ids in (chunk.nodes, chunk.neighbors)
            )
            pairs, pair_idx = np.unique(
                src[chunk.owners()] * len(communities) + dst[chunk.ends],
                return_inverse=True,
            )
            node, neighbor = (
                communities[code] for code in np.divmod(pairs, len(communities))
            )
            yield {
                "node": node,
                "neighbor": neighbor,
                "weight": np.bincount(pair_idx, chunk.weights),
            }

    values = labels.selectExpr("node", "readers", "array(community) AS value")
    return edges.gather(values, relabel, "node long, neighbor long, weight double")
