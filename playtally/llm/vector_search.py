"""Approximate nearest-neighbour search by cosine similarity, using an inverted file (IVF) index with early pruning.

The same random rotation is applied to all vectors, so any prefix of the dimensions gives an unbiased distance estimate.
Each inverted list stores its vectors in column blocks. After each block, a hypothesis test prunes candidates whose
partial distance makes them unlikely to beat the query's k-th best (ADSampling; Gao and Long, 2023). Only the remaining
candidates are scored exactly, on the original vectors.

Input tables have `vec_id` and `embedding` columns. Rows with a null id are ignored, as are vectors that are null, are
all zeros, contain a null or non-finite component, or differ from the most common length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.arrays import lengths_to_offsets
from playtally.llm.corpus import store, limit_arrow_batch_size

DIMENSIONS_PER_BLOCK = 16

# How far a partial distance must exceed its expected value for a candidate to be pruned. Infinity makes pruning exact.
SIGNIFICANCE = 2.1

# Target part sizes for an inverted list and for the queries that probe it. A task scans one pair of parts at a time.
VECTORS_PER_PART = 2048
QUERIES_PER_PART = 1024

_QUERY_BATCH_SIZE = 64
_SAMPLE_ROWS_PER_LIST = 20
_K_MEANS_ROUNDS = 10

# While more than this fraction of pairs is unpruned, a dense matrix product is cheaper than computing only those pairs.
_DENSE_THRESHOLD = 0.05

# Partial distances are single precision. Comparing them with this tolerance preserves exact ties.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the rotation matrix, each inverted list's centroid and size, and a DataFrame of list `parts`."""

    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    parts: DataFrame


def build_index(
    vectors: DataFrame, *, sample_rows: int = 50_000, seed: int = 0
) -> VectorIndex:
    """Build an index over all valid vectors, fitting the centroids on at most `sample_rows` of them."""
    limit_arrow_batch_size(vectors.sparkSession)
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("size"))
        .count()
    )
    dimensions, row_count = dimension_counts.orderBy(
        F.desc("count"), "size"
    ).first() or (1, 0)
    rows = _filter_valid_vectors(vectors).filter(F.size("embedding") == dimensions)
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    sample = _to_scaled_matrix(
        _sample(rows, row_count, sample_rows, seed)
        .toArrow()["embedding"]
        .combine_chunks(),
        dimensions,
    )
    num_lists = max(
        1, min(math.isqrt(row_count) // 2, len(sample) // _SAMPLE_ROWS_PER_LIST)
    )
    centroids = _spherical_k_means(
        _normalize_and_rotate(sample, rotation), num_lists, rng
    )

    @F.arrow_udf("int")
    def find_nearest_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(
                _normalize_and_rotate(
                    _to_scaled_matrix(embeddings, dimensions), rotation
                ),
                centroids,
            ),
            pa.int32(),
        )

    @F.arrow_udf("array<binary>")
    def to_column_blocks(parts: pa.Array) -> pa.Array:
        split_points = range(DIMENSIONS_PER_BLOCK, dimensions, DIMENSIONS_PER_BLOCK)
        blocks = (
            np.split(
                _normalize_and_rotate(
                    _to_scaled_matrix(part.values, dimensions), rotation
                ),
                split_points,
                axis=1,
            )
            for part in parts
        )
        return pa.array(
            [[block.tobytes() for block in part_blocks] for part_blocks in blocks],
            pa.list_(pa.binary()),
        )

    assignments = store(rows.withColumn("list", find_nearest_list("embedding")))
    list_sizes = _list_sizes(assignments, num_lists)
    parts = _group_into_parts(assignments, list_sizes, VECTORS_PER_PART).withColumn(
        "columns", to_column_blocks("rows.embedding")
    )
    return VectorIndex(rotation, centroids, list_sizes, store(parts))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    num_probes: int,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Find each query's `k` nearest neighbours in its `num_probes` nearest lists, probing more if needed to reach `k`.

    Returns `query_id`, `rank`, `vec_id`, `score` (the exact cosine similarity) and `probe` (the list's position in the
    query's probe order). Ties go to the smaller id. Rows with the query's own id are excluded. Duplicate index rows
    are separate candidates, while queries are deduplicated by id, keeping the lexicographically largest embedding.
    """
    rotation = index.rotation
    centroids = index.centroids
    list_sizes = index.list_sizes

    @F.arrow_udf("array<int>")
    def select_probe_lists(embeddings: pa.Array) -> pa.Array:
        similarities = (
            _normalize_and_rotate(
                _to_scaled_matrix(embeddings, len(rotation)), rotation
            )
            @ centroids.T
        )
        order = np.argsort(-similarities, axis=1, kind="stable")
        is_probed = (np.arange(len(centroids)) < num_probes) | (
            np.cumsum(list_sizes[order], axis=1) - list_sizes[order] <= k
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_probed.sum(axis=1)).astype(np.int32),
            order[is_probed].astype(np.int32),
        )

    prepared_queries = store(
        _prepare_queries(index, queries).withColumn(
            "lists", select_probe_lists("embedding")
        )
    )
    initial_probes = prepared_queries.selectExpr(
        "vec_id", "embedding", "-2D AS bar", "0 AS probe", "lists[0] AS list"
    )
    initial_top_k = store(_top_k(_scan(index, initial_probes, k, significance), k))

    # The k-th best score in the nearest list is the pruning threshold (`bar`) for the remaining lists.
    thresholds = initial_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS bar"
    )
    remaining_probes = (
        store(prepared_queries.join(thresholds, "vec_id", "left").fillna({"bar": -2.0}))
        .select(
            "vec_id", "embedding", "bar", F.posexplode("lists").alias("probe", "list")
        )
        .filter("probe > 0")
    )
    candidates = initial_top_k.drop("rank").union(
        _scan(index, remaining_probes, k, significance)
    )
    return _top_k(candidates, k).select("query_id", "rank", "vec_id", "score", "probe")


def probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    *,
    sample_queries: int = 200,
    seed: int = 0,
) -> int:
    """Estimate the probe count needed to reach `recall`, using exhaustive search on up to `sample_queries` queries."""
    queries = _prepare_queries(index, queries)
    sample = queries.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(sample_queries)
    ground_truth = search(index, sample, k, len(index.centroids), math.inf)
    probe_ranks = ground_truth.select("probe").toArrow()["probe"].to_numpy()
    return (
        int(np.quantile(probe_ranks, recall, method="higher")) + 1
        if len(probe_ranks)
        else 1
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _prepare_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == len(index.rotation)
    )
    return valid_queries.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _sample(rows: DataFrame, row_count: int, limit: int, seed: int) -> DataFrame:
    sample_key = (
        F.pmod(F.xxhash64(F.lit(seed), "vec_id", "embedding"), 1 << 62)
        / (1 << 62)
        * row_count
    )
    return (
        rows.withColumn("place", sample_key)
        .filter(F.col("place") < limit)
        .orderBy("place")
        .limit(limit)
    )


def _to_scaled_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Convert embeddings to float64 rows, each scaled by a power of two to avoid overflow while preserving cosines."""
    rows = embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def _normalize_and_rotate(rows: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return (rows / _norms(rows)[:, None] @ rotation).astype(np.float32)


def _nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (batch @ centroids.T).argmax(axis=1)
            for batch in np.array_split(rows, len(rows) // 4096 + 1)
        ]
    )


def _spherical_k_means(
    rows: np.ndarray, lists: int, rng: np.random.Generator
) -> np.ndarray:
    if len(rows) == 0:
        return np.ones((1, rows.shape[1]), np.float32)
    centroids = rows[rng.choice(len(rows), lists, replace=False)]
    for _ in range(_K_MEANS_ROUNDS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(rows, centroids), rows)
        is_nonzero = _norms(sums) > 0
        centroids[is_nonzero] = sums[is_nonzero] / _norms(sums[is_nonzero])[:, None]
    return centroids


def _list_sizes(rows: DataFrame, lists: int) -> np.ndarray:
    counts = dict(rows.groupBy("list").count().collect())
    return np.array([counts.get(list_id, 0) for list_id in range(lists)])


def _with_part_count(
    rows: DataFrame, list_sizes: np.ndarray, rows_per_part: int
) -> DataFrame:
    """Add each list's part count as `parts`. The broadcast is small: there are fewer lists than k-means sample rows."""
    num_parts = np.maximum(-(-list_sizes // rows_per_part), 1)
    counts = {"list": np.arange(len(num_parts), dtype=np.int32), "parts": num_parts}
    return rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(pa.table(counts))), "list"
    )


def _group_into_parts(
    rows: DataFrame, list_sizes: np.ndarray, rows_per_part: int
) -> DataFrame:
    """Hash-partition each `list` into parts with a target size of `rows_per_part`, and collect each part's `rows`."""
    return (
        _with_part_count(rows, list_sizes, rows_per_part)
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
        .repartition("list", "part")
        .groupBy("list", "part")
        .agg(F.collect_list(F.struct(*rows.drop("list").columns)).alias("rows"))
    )


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _scan(
    index: VectorIndex, probes: DataFrame, k: int, significance: float
) -> DataFrame:
    """Return up to `k` best candidates per probe and list part, pruned against the probe's score threshold `bar`."""
    rotation = index.rotation
    queries_per_list = _list_sizes(probes, len(index.centroids))

    def scan_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_rows, rows, columns in zip(*batch.columns):
                yield from _scan_part(
                    query_rows.values,
                    rows.values,
                    columns.as_py(),
                    rotation,
                    k,
                    significance,
                )

    part_id = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    query_parts = _group_into_parts(probes, queries_per_list, QUERIES_PER_PART).toDF(
        "list", "query_part", "asked"
    )
    query_parts = _with_part_count(
        query_parts, index.list_sizes, VECTORS_PER_PART
    ).withColumn("part", part_id)
    index_parts = _with_part_count(
        index.parts, queries_per_list, QUERIES_PER_PART
    ).withColumn("query_part", part_id)
    part_pairs = query_parts.join(index_parts, ["list", "part", "query_part"]).select(
        "asked", "rows", "columns"
    )
    return part_pairs.mapInArrow(
        scan_parts, "query_id long, vec_id long, score double, probe int"
    )


def _scan_part(
    query_rows: pa.StructArray,
    rows: pa.StructArray,
    columns: list[bytes],
    rotation: np.ndarray,
    k: int,
    significance: float,
) -> Iterator[pa.RecordBatch]:
    ids = rows.field("vec_id").to_numpy()
    vectors = _to_scaled_matrix(rows.field("embedding"), len(rotation))
    blocks = [
        np.frombuffer(block, np.float32).reshape(len(ids), -1) for block in columns
    ]
    norms = _norms(vectors)
    for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
        batch = query_rows[start : start + _QUERY_BATCH_SIZE]
        query_ids = batch.field("vec_id").to_numpy()
        queries = _to_scaled_matrix(batch.field("embedding"), len(rotation))
        thresholds = 2 - 2 * batch.field("bar").to_numpy()
        distances = adaptive_distances(
            _normalize_and_rotate(queries, rotation), blocks, thresholds, significance
        )
        distances[query_ids[:, None] == ids] = np.inf

        kth = min(k, len(ids)) - 1
        top_k_cutoff = (
            np.partition(distances, kth, axis=1)[:, kth : kth + 1] + _TOLERANCE
        )
        query_idx, row_idx = np.nonzero(
            (distances <= top_k_cutoff) & np.isfinite(distances)
        )
        scores = (queries[query_idx] * vectors[row_idx]).sum(axis=1) / (
            _norms(queries)[query_idx] * norms[row_idx]
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
        ]
        output_columns = [
            query_ids[query_idx[top_k_idx]],
            ids[row_idx[top_k_idx]],
            scores[top_k_idx],
            batch.field("probe").take(query_idx[top_k_idx]),
        ]
        yield pa.record_batch(output_columns, ["query_id", "vec_id", "score", "probe"])


def adaptive_distances(
    queries: np.ndarray,
    blocks: list[np.ndarray],
    thresholds: np.ndarray,
    significance: float,
) -> np.ndarray:
    """Compute squared distances from rotated unit queries to the vectors in `blocks`, with infinity for pruned pairs.

    After d of D dimensions, a pair is pruned if its partial distance exceeds the query's threshold times
    d / D * (1 + significance / sqrt(d)) ** 2, or the threshold itself. A threshold above 4 disables pruning.
    """
    shape = (len(queries), len(blocks[0]))
    active_pairs = np.arange(math.prod(shape))
    partial_distances = np.float32(0)
    dims_scanned = 0
    thresholds = np.repeat(
        np.where(thresholds > 4, np.inf, thresholds).astype(np.float32), shape[1]
    )
    for block in blocks:
        query_block = queries[:, dims_scanned : dims_scanned + block.shape[1]]
        dims_scanned += block.shape[1]
        if len(active_pairs) > _DENSE_THRESHOLD * math.prod(shape):
            block_distances = (
                (query_block * query_block).sum(axis=1)[:, None]
                + (block * block).sum(axis=1)
                - 2 * query_block @ block.T
            )
            partial_distances = (
                partial_distances + block_distances.ravel()[active_pairs]
            )
        else:
            partial_distances = partial_distances + np.square(
                query_block[active_pairs // shape[1]] - block[active_pairs % shape[1]]
            ).sum(axis=1)
        threshold_scale = min(
            1.0,
            dims_scanned
            / queries.shape[1]
            * (1 + significance / math.sqrt(dims_scanned)) ** 2,
        )
        keep_mask = partial_distances <= thresholds * threshold_scale + _TOLERANCE
        active_pairs = active_pairs[keep_mask]
        partial_distances = partial_distances[keep_mask]
        thresholds = thresholds[keep_mask]
    distances = np.full(math.prod(shape), np.inf, np.float32)
    distances[active_pairs] = partial_distances
    return distances.reshape(shape)
