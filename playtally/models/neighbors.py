"""Approximate nearest neighbour search over audio features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.models.audio import AUDIO_FEATURES, audio_vectors
from playtally.operators.ranking import top_k_per_group
from playtally.session import get_shuffle_partitions

# Nine 7-bit coordinates fit in one bigint. The grid spans eight standard deviations on either side of the mean.
CURVE_BITS = 7
CELLS_PER_DEVIATION = 8

MIN_BLOCKS_PER_TASK = 16


def similar_songs(
    songs: DataFrame,
    k: int = 5,
    num_curves: int = 8,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find each song's `k` approximate nearest neighbours by audio features, ranked by exact distance.

    Songs are sorted along several randomly rotated Z-order curves, and each block of `block_size` songs is
    searched by brute force. Near neighbours are likely to share a block on at least one curve, and raising
    `num_curves` improves recall. Block size is independent of density, so the search scales linearly.
    """
    vectors = audio_vectors(songs)
    max_tasks = vectors.count() * num_curves // (block_size * MIN_BLOCKS_PER_TASK)
    sort_keys = ["curve", "position", "track_id"]
    candidates = (
        vectors.select(
            "*",
            F.posexplode(_curve_positions(num_curves, seed)).alias("curve", "position"),
        )
        .repartitionByRange(
            max(1, min(max_tasks, get_shuffle_partitions(songs.sparkSession))),
            *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .select("track_id", "audio")
        .mapInArrow(
            _make_block_search(k, block_size),
            "track_id string, similar_track_id string, distance double",
        )
        .repartition("track_id")
        .groupBy("track_id", "similar_track_id")
        .agg(F.min("distance").alias("distance"))
    )
    nearest = top_k_per_group(
        candidates, ["track_id"], "distance, similar_track_id", k, "neighbor_rank"
    )
    return nearest.select("track_id", "neighbor_rank", "similar_track_id", "distance")


def _curve_positions(num_curves: int, seed: int) -> Column:
    """Return an array of the song's Z-order value on each curve, computed by bit-interleaving its grid coordinates."""
    dim = len(AUDIO_FEATURES)
    rng = np.random.default_rng(seed)
    rotations = np.hstack(
        [np.linalg.qr(rng.normal(size=(dim, dim)))[0] for _ in range(num_curves)]
    )
    shifts = rng.uniform(-0.5, 0.5, num_curves * dim)
    axis_bits = 1 << np.arange(dim)

    @F.arrow_udf("array<bigint>")
    def encode_z_order(audio: pa.Array) -> pa.Array:
        rotated = audio.flatten().to_numpy().reshape(-1, dim) @ rotations + shifts
        cells = np.clip(
            rotated * CELLS_PER_DEVIATION + 2 ** (CURVE_BITS - 1), 0, 2**CURVE_BITS - 1
        )
        cells = cells.astype(np.int64).reshape(-1, dim)
        interleaved = sum(
            (((cells >> bit) & 1) @ axis_bits) << (bit * dim)
            for bit in range(CURVE_BITS)
        )
        return pa.FixedSizeListArray.from_arrays(interleaved, num_curves).cast(
            pa.list_(pa.int64())
        )

    return encode_z_order("audio")


def _make_block_search(k: int, block_size: int):
    """Build a `mapInArrow` function that finds each song's `k` nearest neighbours within its block.

    The last block of a partition also includes any remaining rows.
    """
    dim = len(AUDIO_FEATURES)

    def search_block(block: pa.Table):
        # Deduplicate by track id, since a block that spans two curves can contain the same song twice.
        tracks = block["track_id"].combine_chunks().dictionary_encode()
        first_rows = np.unique(tracks.indices.to_numpy(), return_index=True)[1]
        points = (
            block["audio"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dim)[first_rows]
        )
        num_neighbors = min(k, len(points) - 1)
        if num_neighbors < 1:
            return
        partial_sq_distances = (points**2).sum(axis=1) - 2 * points @ points.T
        np.fill_diagonal(partial_sq_distances, np.inf)
        query_idx = np.repeat(np.arange(len(points)), num_neighbors)
        neighbor_idx = np.argpartition(partial_sq_distances, num_neighbors - 1, axis=1)[
            :, :num_neighbors
        ].ravel()
        yield pa.record_batch(
            {
                "track_id": tracks.dictionary.take(query_idx),
                "similar_track_id": tracks.dictionary.take(neighbor_idx),
                "distance": np.linalg.norm(
                    points[query_idx] - points[neighbor_idx], axis=1
                ),
            }
        )

    def search_partition(batches):
        pending = None
        for batch in batches:
            pending = (
                pa.table(batch)
                if pending is None
                else pa.concat_tables([pending, pa.table(batch)])
            )
            while pending.num_rows >= 2 * block_size:
                yield from search_block(pending.slice(0, block_size))
                pending = pending.slice(block_size)
        if pending is not None:
            yield from search_block(pending)

    return search_partition
