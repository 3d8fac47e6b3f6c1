"""Distributed listing, reading and moving of individual files.

Spark's file listing skips empty files and its text source strips the byte order mark. Header validation
needs to detect both, so these operations use Arrow file systems on the executors.
"""

import io
import os
import posixpath
import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import reduce
from itertools import accumulate, batched, chain, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally import storage
from playtally.scratch import materialize

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = "object_key string, modified_at bigint, size_bytes bigint"

# Approximate buffer size at which a task flushes its results, and the estimated per-row overhead excluding text.
_BATCH_BYTES = 4_000_000
_ROW_BYTES = 1_000

# Object stores have high per-request latency, so each task processes this many files concurrently.
_MAX_CONCURRENT_REQUESTS = 8


class _Root:
    """Per-task access to a root directory. Keys are relative to the root, and timestamps are epoch microseconds."""

    def __init__(self, uri: str):
        scheme, _, location = uri.partition(":")
        if scheme == "file":
            self.file_system = fs.LocalFileSystem()
            self.path = location
        else:
            self.file_system, self.path = fs.FileSystem.from_uri(
                "s3:" + location if scheme == "s3a" else uri
            )

    def for_each(
        self,
        files: Iterable[dict],
        func: Callable[["_Root", dict], Iterable[dict]],
        max_workers: int = _MAX_CONCURRENT_REQUESTS,
    ) -> Iterator[dict]:
        """Yield the rows `func` returns for each file. Prefetches only the first row, for `max_workers` files at a time."""

        def prefetch(file: dict) -> Iterator[dict]:
            rows = iter(func(self, file))
            return chain(list(islice(rows, 1)), rows)

        with ThreadPoolExecutor(max_workers) as pool:
            for batch in batched(files, max_workers):
                yield from chain.from_iterable(pool.map(prefetch, batch))

    def locate(self, key: str) -> str:
        return posixpath.join(self.path, key).rstrip("/")

    def entry(self, key: str) -> dict | None:
        """Return the listing entry for a file, or None if it does not exist."""
        info = self.file_system.get_file_info(self.locate(key))
        return _build_file_entry(key, info) if info.is_file else None

    def entries(self, prefix: str) -> Iterator[dict]:
        """List a directory non-recursively. Subdirectory keys end in a slash.

        Local and mounted directories are streamed. For object stores, Arrow can only return a directory's full listing.
        """
        if isinstance(self.file_system, fs.LocalFileSystem):
            file_infos = self._mounted_entries(self.locate(prefix))
        else:
            file_infos = self.file_system.get_file_info(
                fs.FileSelector(self.locate(prefix), allow_not_found=True)
            )
        for info in file_infos:
            key = posixpath.join(prefix, info.base_name)
            if info.is_file:
                yield _build_file_entry(key, info)
            elif info.type == fs.FileType.Directory:
                yield {"object_key": key + "/"}

    def _mounted_entries(self, path: str) -> Iterator[fs.FileInfo]:
        with suppress(FileNotFoundError), os.scandir(path) as children:
            yield from (
                self.file_system.get_file_info(child.path) for child in children
            )

    def open(self, key: str) -> io.BufferedReader:
        return io.BufferedReader(self.file_system.open_input_file(self.locate(key)))

    def move(self, file: dict) -> str:
        current_entry = self.entry(file["object_key"])
        if current_entry is None:
            return "moved" if self.entry(file["target_key"]) else "vanished"
        if not current_entry.items() <= file.items():
            return "changed"
        source = self.locate(file["object_key"])
        target = self.locate(file["target_key"])
        self.file_system.create_dir(posixpath.dirname(target))
        self.file_system.move(source, target)
        return "moved"


def list_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Return a snapshot of `object_key`, `modified_at` and `size_bytes` for every file under `prefix` in `root`.

    The tree is traversed breadth-first, with each level's directories distributed across the executors.
    """

    def list_directory(root_dir: _Root, directory: dict) -> Iterator[dict]:
        return root_dir.entries(directory["object_key"])

    def list_children(directories: DataFrame) -> DataFrame:
        return materialize(
            _flat_map_files(directories, root, list_directory, _ENTRY_SCHEMA)
        )

    is_directory = F.col("size_bytes").isNull()
    levels = [
        list_children(
            spark.range(1, numPartitions=1).select(F.lit(prefix).alias("object_key"))
        )
    ]
    while not (directories := levels[-1].where(is_directory)).isEmpty():
        levels.append(list_children(_repartition_files(directories)))
    return _modified_at_to_timestamp(
        reduce(DataFrame.union, levels).where(~is_directory)
    )


def relist_files(files: DataFrame, root: str) -> DataFrame:
    """Refresh the listing for the given files, dropping any that no longer exist."""

    def stat_file(root_dir: _Root, file: dict) -> Iterable[dict]:
        return filter(None, [root_dir.entry(file["object_key"])])

    return _modified_at_to_timestamp(
        _flat_map_files(
            _repartition_files(files.select("object_key")),
            root,
            stat_file,
            _ENTRY_SCHEMA,
        )
    )


def with_first_lines(files: DataFrame, root: str) -> DataFrame:
    """Add a `first_line` column to the listing, dropping files that no longer exist."""

    def read_first_line(root_dir: _Root, file: dict) -> Iterator[dict]:
        with suppress(FileNotFoundError), root_dir.open(file["object_key"]) as stream:
            line = stream.readline()
            yield {
                **file,
                "first_line": line.removesuffix(b"\n").decode(errors="replace"),
            }

    return _modified_at_to_timestamp(
        _flat_map_files(
            _repartition_files(_modified_at_to_micros(files)),
            root,
            read_first_line,
            f"{_ENTRY_SCHEMA}, first_line string",
        )
    )


def read_contents(files: DataFrame, root: str, min_partitions: int = 1) -> DataFrame:
    """Return the `object_key` and full `content` of each listed file, using at least `min_partitions` partitions."""

    def read_file(root_dir: _Root, file: dict) -> Iterator[dict]:
        with root_dir.open(file["object_key"]) as stream:
            yield {**file, "content": stream.read()}

    return _flat_map_files(
        _repartition_files(files.select("object_key"), min_partitions),
        root,
        read_file,
        "object_key string, content string",
    )


def read_pieces(
    splits: DataFrame, root: str, split_bytes: int, min_partitions: int = 1
) -> DataFrame:
    """Add the `content` of each file split, indexed by `piece`: the lines that start within its byte range."""

    def read_split(root_dir: _Root, split: dict) -> list[dict]:
        with root_dir.open(split["object_key"]) as stream:
            return [
                {
                    **split,
                    "content": _read_lines_in_range(
                        stream, split["piece"] * split_bytes, split_bytes
                    ),
                }
            ]

    # Large splits do not benefit from concurrent requests.
    max_workers = min(_MAX_CONCURRENT_REQUESTS, _BATCH_BYTES // split_bytes + 1)
    return _flat_map_files(
        _repartition_files(splits, min_partitions, "piece"),
        root,
        read_split,
        _extend_schema(splits, "content string"),
        max_workers,
    )


def open_part_files(uri: str, prefix: str) -> Iterator[io.BufferedReader]:
    """Open each Spark part file under `prefix` in `uri` from within a task. Yields nothing if the directory is missing."""
    root_dir = _Root(uri)
    for key in sorted(entry["object_key"] for entry in root_dir.entries(prefix)):
        if posixpath.basename(key).startswith("part-"):
            with root_dir.open(key) as stream:
                yield stream


def move_files(files: DataFrame, root: str) -> DataFrame:
    """Move each listed file to its `target_key`, and return the files with their `outcome`.

    A move is a rename or, on object stores, a full copy followed by a delete, so an interrupted run
    loses no data and can be retried. A file modified since it was listed is left in place and
    reported as `changed`.
    """

    def move_file(root_dir: _Root, file: dict) -> list[dict]:
        return [{**file, "outcome": root_dir.move(file)}]

    moves = _repartition_files(_modified_at_to_micros(files))
    return materialize(
        _modified_at_to_timestamp(
            _flat_map_files(
                moves, root, move_file, _extend_schema(moves, "outcome string")
            )
        )
    )


def _read_lines_in_range(stream: io.BufferedReader, start: int, size: int) -> bytes:
    """Read the complete lines that start within a byte range. Finds the end offset first to avoid copying the data."""
    end = min(start + size, stream.raw.size())
    if start:
        stream.seek(start - 1)
        start += len(stream.readline(size + 1)) - 1
    if start >= end:
        return b""
    stream.seek(end - 1)
    end += len(stream.readline()) - 1
    stream.seek(start)
    return stream.read(end - start)


def _build_file_entry(key: str, info: fs.FileInfo) -> dict:
    return {
        "object_key": key,
        "modified_at": info.mtime_ns // 1000,
        "size_bytes": info.size,
    }


def _extend_schema(df: DataFrame, column_ddl: str) -> str:
    return ", ".join([*map(" ".join, df.dtypes), column_ddl])


def _modified_at_to_micros(files: DataFrame) -> DataFrame:
    return files.withColumn("modified_at", F.unix_micros("modified_at"))


def _modified_at_to_timestamp(files: DataFrame) -> DataFrame:
    return files.withColumn("modified_at", F.timestamp_micros("modified_at"))


def _repartition_files(
    files: DataFrame, min_partitions: int = 1, *extra_keys: str
) -> DataFrame:
    return files.repartition(
        max(min_partitions, files.sparkSession.sparkContext.defaultParallelism),
        "object_key",
        *extra_keys,
    )


def _flat_map_files(
    files: DataFrame,
    root: str,
    func: Callable[[_Root, dict], Iterable[dict]],
    schema: str,
    max_workers: int = _MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Apply `func` to each row of `files` and flatten the results. `func` may return string columns as UTF-8 bytes."""
    uri = storage.qualify_path(files.sparkSession, root)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        rows = (row for batch in batches for row in batch.to_struct_array())
        results, buffered_bytes = [], 0
        for result in _Root(uri).for_each(
            (row.as_py() for row in rows), func, max_workers
        ):
            results.append(result)
            buffered_bytes += _ROW_BYTES + sum(
                len(value)
                for value in result.values()
                if isinstance(value, str | bytes)
            )
            del result
            if buffered_bytes >= _BATCH_BYTES:
                yield _to_record_batch(results, arrow_schema)
                results, buffered_bytes = [], 0
        yield _to_record_batch(results, arrow_schema)

    return files.mapInArrow(process_partition, schema)


def _to_record_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    def build_column(field: pa.Field) -> pa.Array:
        values = [row.get(field.name) for row in rows]
        is_encoded = field.type == pa.string() and all(
            isinstance(value, bytes) for value in values
        )
        return _to_string_array(values) if is_encoded else pa.array(values, field.type)

    return pa.record_batch(list(map(build_column, schema)), schema=schema)


def _to_string_array(contents: list[bytes]) -> pa.Array:
    """Convert UTF-8 bytes to an Arrow string array, replacing invalid sequences with U+FFFD.

    Valid input is not decoded, since a Python string can take up to four bytes per character.
    """
    offsets = pa.array([0, *accumulate(map(len, contents))], pa.int32())
    string_array = pa.StringArray.from_buffers(
        len(contents), offsets.buffers()[1], pa.py_buffer(b"".join(contents))
    )
    try:
        string_array.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [content.decode(errors="replace").encode() for content in contents],
            pa.string(),
        )
    return string_array
