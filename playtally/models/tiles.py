"""Graphs with 2D edge partitioning. Edges are shuffled once and persisted, so iterations shuffle only node values.

Nodes are hash-partitioned into stripes (row blocks) and neighbours into bands (column blocks). The edges of one stripe
and band form a tile, stored as a directory of chunks on shared storage. A tile's task receives the values for its band
through a shuffle and reads the chunks sequentially.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from playtally import storage
from playtally.scratch import new_scratch_path, releasing_shuffles
from playtally.sources.files import open_part_files

# Serialise these helpers with the task closure so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TILE = 50_000_000
EDGES_PER_CHUNK = 1_000_000

# Limit parallelism for small graphs: use one additional core per this many edges.
FEWEST_EDGES_PER_CORE = 100_000

_PACKED_SCHEMA = "target int, nodes binary, values binary"
_CHUNK_DTYPES = {
    "nodes": "<i8",
    "starts": "<i4",
    "neighbors": "<i8",
    "ends": "<i4",
    "weights": "<f8",
}


class EdgeChunk(NamedTuple):
    """Edges sorted by node, in a compressed sparse row (CSR) layout.

    The edges of `nodes[i]` begin at offset `starts[i]`, and `ends` holds each edge's index into `neighbors`.
    """

    nodes: np.ndarray
    starts: np.ndarray
    neighbors: np.ndarray
    ends: np.ndarray
    weights: np.ndarray

    def owners(self) -> np.ndarray:
        """Return each edge's index into `nodes`."""
        return np.repeat(
            np.arange(len(self.nodes)), np.diff(self.starts, append=len(self.ends))
        )

    def readers(self, stripes: int) -> np.ndarray:
        """Return a bitmask per node of its own stripe and its neighbours' stripes. Stripes map to bits modulo 64."""
        node_bits, neighbor_bits = (
            1 << ids % stripes % 64 for ids in (self.nodes, self.neighbors)
        )
        return node_bits | np.bitwise_or.reduceat(neighbor_bits[self.ends], self.starts)


@dataclass(frozen=True)
class TiledGraph:
    """A tiled graph of weighted edges from a `node` to a `neighbor`, both identified by 64-bit hashes."""

    spark: SparkSession
    folder: str
    stripes: int
    bands: int

    @classmethod
    def of(
        cls,
        edges: DataFrame,
        num_edges: int,
        edges_per_tile: int = EDGES_PER_TILE,
        whole_nodes: bool = False,
    ) -> Self:
        """Partition `edges` into tiles and write them to storage, summing the weights of parallel edges.

        `num_edges` may be an estimate. With `whole_nodes`, all edges of a node are stored in the same chunk.
        """
        spark = edges.sparkSession
        cores = min(
            spark.sparkContext.defaultParallelism,
            num_edges // FEWEST_EDGES_PER_CORE + 1,
        )
        num_tiles = max(cores, math.ceil(num_edges / edges_per_tile))
        bands = 1 if whole_nodes else math.isqrt(num_tiles)
        stripes = math.ceil(num_tiles / bands)
        chunks = num_edges // (stripes * bands * EDGES_PER_CHUNK) + 1

        def encode_chunk(batches):
            if batches := [batch for batch in batches if batch.num_rows]:
                chunk = _build_chunk(
                    *(
                        column.to_numpy()
                        for column in pa.Table.from_batches(batches).columns
                    )
                )
                fields = {
                    name: [getattr(chunk, name).astype(dtype).tobytes()]
                    for name, dtype in _CHUNK_DTYPES.items()
                }
                tile = chunk.nodes[0] % stripes * bands + chunk.neighbors[0] % bands
                yield pa.record_batch({"tile": [tile]} | fields)

        chunk_id = F.pmod("node", F.lit(stripes * chunks)) * bands + F.pmod(
            "neighbor", F.lit(bands)
        )
        df = edges.select("node", "neighbor", "weight").repartitionById(
            stripes * chunks * bands, chunk_id.cast("int")
        )
        schema = ", ".join(
            ["tile bigint", *(f"{name} binary" for name in _CHUNK_DTYPES)]
        )
        folder = storage.qualify_path(spark, new_scratch_path(spark, "tiles"))
        with releasing_shuffles(spark):
            df.mapInArrow(encode_chunk, schema).write.partitionBy("tile").parquet(
                folder, compression="zstd"
            )
        return cls(spark, folder, stripes, bands)

    def scan(self, func: Callable[[EdgeChunk], dict], schema: str) -> DataFrame:
        """Apply `func` to each chunk and return the resulting columns as a DataFrame."""
        folder = self.folder
        num_tiles = self.stripes * self.bands

        def scan_tiles(batches):
            for batch in batches:
                for tile in batch["id"].to_pylist():
                    yield from map(
                        pa.record_batch, map(func, _read_chunks(folder, tile))
                    )

        return self.spark.range(num_tiles, numPartitions=num_tiles).mapInArrow(
            scan_tiles, schema
        )

    def gather(
        self, values: DataFrame, func: Callable[..., Iterable[dict]], schema: str
    ) -> DataFrame:
        """Apply `func(chunks, nodes, values)` to each tile, passing the sorted nodes of its band and their values.

        `values` must have one row per `node`, with an array as its `value`. If it also has a `readers` bitmask
        (see `EdgeChunk.readers`), each value is sent only to the stripes in that mask.
        """
        folder = self.folder
        stripes = self.stripes
        bands = self.bands
        dtype = _get_value_dtype(values)

        def route(batches):
            for batch in batches:
                nodes = batch["node"].to_numpy()
                rows = batch["value"].flatten().to_numpy().reshape(len(nodes), -1)
                stripe_bits = (
                    batch["readers"].to_numpy()
                    if "readers" in batch.column_names
                    else -1
                )
                for stripe, band in np.ndindex(stripes, bands):
                    if (
                        mask := (nodes % bands == band)
                        & (stripe_bits >> stripe % 64 & 1 == 1)
                    ).any():
                        yield pa.record_batch(
                            _pack_values(stripe * bands + band, nodes[mask], rows[mask])
                        )

        def process_tile(batches):
            if messages := _unpack_values(batches, dtype):
                tile, (nodes, rows) = messages[0][0], _sum_by_node(messages)
                yield from map(
                    pa.record_batch, func(_read_chunks(folder, tile), nodes, rows)
                )

        return (
            values.mapInArrow(route, _PACKED_SCHEMA)
            .repartitionById(stripes * bands, "target")
            .mapInArrow(process_tile, schema)
        )

    def times(self, values: DataFrame) -> DataFrame:
        """Multiply the adjacency matrix by `values`.

        Each `node` that has edges gets the weighted sum of its neighbours' arrays as its `value`.
        """
        stripes = self.stripes
        bands = self.bands
        dtype = _get_value_dtype(values)

        def multiply(chunks, nodes, rows):
            for chunk in chunks:
                columns = np.ascontiguousarray(
                    rows[np.searchsorted(nodes, chunk.neighbors)].T
                )
                dst_idx, weights = chunk.ends.astype(np.intp), chunk.weights.astype(
                    dtype
                )
                sums = np.stack(
                    [
                        np.add.reduceat(col.take(dst_idx) * weights, chunk.starts)
                        for col in columns
                    ],
                    axis=1,
                )
                targets = chunk.nodes % (stripes * bands)
                for target in np.unique(targets):
                    yield _pack_values(
                        target, chunk.nodes[targets == target], sums[targets == target]
                    )

        def merge_sums(batches):
            if messages := _unpack_values(batches, dtype):
                nodes, sums = _sum_by_node(messages)
                arrays = pa.ListArray.from_arrays(
                    np.arange(len(nodes) + 1) * sums.shape[1], sums.ravel()
                )
                yield from pa.table({"node": nodes, "value": arrays}).to_batches(10_000)

        partial_sums = self.gather(values, multiply, _PACKED_SCHEMA).repartitionById(
            stripes * bands, "target"
        )
        return partial_sums.mapInArrow(
            merge_sums, f"node bigint, value {dict(values.dtypes)['value']}"
        )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with the same `weight`."""
    return edges.select("node", "neighbor", "weight").union(
        edges.select("neighbor", "node", "weight")
    )


def _build_chunk(
    node: np.ndarray, neighbor: np.ndarray, weight: np.ndarray
) -> EdgeChunk:
    (nodes, src_idx), (neighbors, dst_idx) = (
        np.unique(ids, return_inverse=True) for ids in (node, neighbor)
    )
    pairs, pair_idx = np.unique(src_idx * len(neighbors) + dst_idx, return_inverse=True)
    starts = np.searchsorted(pairs, np.arange(len(nodes)) * len(neighbors))
    return EdgeChunk(
        nodes, starts, neighbors, pairs % len(neighbors), np.bincount(pair_idx, weight)
    )


def _read_chunks(folder: str, tile: int) -> Iterator[EdgeChunk]:
    for part_file in open_part_files(folder, f"tile={tile}"):
        for row in pq.ParquetFile(part_file).read(use_threads=False).to_pylist():
            yield EdgeChunk(
                *(
                    np.frombuffer(row[name], dtype)
                    for name, dtype in _CHUNK_DTYPES.items()
                )
            )


def _get_value_dtype(values: DataFrame) -> type:
    return to_arrow_type(values.schema["value"].dataType.elementType).to_pandas_dtype()


def _pack_values(target: int, nodes: np.ndarray, rows: np.ndarray) -> dict:
    return {
        "target": np.array([target], np.int32),
        "nodes": [nodes.tobytes()],
        "values": [rows.tobytes()],
    }


def _unpack_values(
    batches: Iterable[pa.RecordBatch], kind: type
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    messages = []
    for batch in batches:
        for row in batch.to_pylist():
            nodes = np.frombuffer(row["nodes"], np.int64)
            messages.append(
                (
                    row["target"],
                    nodes,
                    np.frombuffer(row["values"], kind).reshape(len(nodes), -1),
                )
            )
    return messages


def _sum_by_node(
    messages: list[tuple[int, np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes and their summed values. `messages` is emptied in place to free memory."""
    nodes = np.unique(np.concatenate([node_ids for _, node_ids, _ in messages]))
    sums = np.zeros((len(nodes), messages[0][2].shape[1]), messages[0][2].dtype)
    while messages:
        _, node_ids, rows = messages.pop()
        sums[np.searchsorted(nodes, node_ids)] += rows
    return nodes, sums
