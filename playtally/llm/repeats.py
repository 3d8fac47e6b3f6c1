"""Exact substring deduplication of a corpus, without building a global suffix array.

Each window of the minimum length has an anchor (a minimizer): the smallest hash among its shorter substrings. Equal
windows have equal anchors, so the corpus can be partitioned by anchor. Texts are split into overlapping segments whose
windows share an anchor, segments with the same anchor are shuffled to one task, and a Burrows-Wheeler index over each
block of segments finds the repeated windows. Identical segments are deduplicated before the shuffle and carry a copy
count. A skewed anchor, with too many distinct segments for one block, is split into parts. The distinct windows of each
part are then searched recursively, with longer substrings as anchors.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.llm.arrays import flat_bytes, sliding_integers
from playtally.llm.burrows_wheeler import ALONE, REPEATED, find_window_runs
from playtally.llm.corpus import (
    concat_bytes,
    let,
    row_key,
    store,
    limit_arrow_batch_size,
    sanitize_text,
)
from playtally.operators.joins import lookup

# A block is indexed once its segments reach this many bytes. Each anchor adds at most about `anchor_bytes`.
BLOCK_BYTES = 1 << 18

# Anchors are computed for this many windows at a time, which also bounds the segment length.
_CHUNK_SIZE = 1 << 15

# Each recursion level divides the slack (window length minus anchor length) by this factor.
_NARROWING_FACTOR = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(
    docs: DataFrame, *, min_bytes: int = 400, anchor_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` as `start` and `end` byte offsets,
    and the `kept` bytes, which may be split mid-character. All occurrences are removed, including the first, so
    duplicate rows lose all their text unless it is shorter than `min_bytes`. Occurrences may overlap or share a text,
    but never cross text boundaries. Null text is treated as empty, and ids may be null or duplicated.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        row_key().alias("key"), sanitize_text().cast("binary").alias("bytes")
    )
    slack = min(min_bytes * 2 // 3, min_bytes - 8)
    repeated_spans = _find_repeated_spans(
        texts.withColumn("copies", F.lit(1)), min_bytes, slack, anchor_bytes
    )
    spans = repeated_spans.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("all")
    )
    spans = store(spans.select("key", let(F.col("all"), _merge_spans).alias("spans")))

    kept_slices = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.length("bytes")),
        lambda start, end: F.substring("bytes", start + 1, end - start),
    )
    return (
        texts.join(spans.hint("shuffle_hash"), "key", "left")
        .withColumns(
            {
                "spans": F.coalesce("spans", F.array()),
                "n_bytes": F.length("bytes").cast("long"),
            }
        )
        .select(
            "key.doc_id", "n_bytes", "spans", concat_bytes(kept_slices).alias("kept")
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The spans must be sorted, and none may contain another."""
    first_spans = F.filter(
        spans,
        lambda span, i: span.start > F.coalesce(F.get(spans, i - 1).end, F.lit(-1)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(span.end < F.get(spans, i + 1).start, F.lit(True)),
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, slack: int, anchor_bytes: int
) -> DataFrame:
    """Return the `key`, `start` and `end` of each run of repeated windows in `bytes`, weighting rows by `copies`.

    Anchors are `slack` bytes shorter than a window. With zero slack, all segments that share an anchor are identical.
    """

    @F.arrow_udf("array<struct<anchor: long, start: int, size: int, echoes: boolean>>")
    def segment_texts(batch: pa.Array) -> pa.Array:
        return _segment_by_anchor(batch, window_size, slack)

    def with_digest(segment: Column) -> Column:
        return segment.withField(
            "digest", F.xxhash64(F.substring("bytes", segment.start + 1, segment.size))
        )

    segments = store(
        texts.withColumn("segments", segment_texts("bytes")).select(
            "key", "copies", F.inline(F.transform("segments", with_digest))
        )
    )
    occurrences = F.sum(F.col("copies") + F.col("echoes").cast("int")).alias(
        "occurrences"
    )
    repeated_anchors = store(
        segments.groupBy("anchor")
        .agg(occurrences)
        .where("occurrences > 1")
        .select("anchor")
    )
    segments = store(segments.join(repeated_anchors, "anchor", "left_semi"))

    first_location = F.min(F.struct("key", "start", "size")).alias("place")
    distinct_segments = segments.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), first_location
    )
    segments_to_extract = F.collect_list(
        F.struct("anchor", "digest", "copies", "place.start", "place.size")
    ).alias("wanted")
    pieces = store(
        texts.drop("copies")
        .join(distinct_segments.groupBy("place.key").agg(segments_to_extract), "key")
        .dropDuplicates(["key"])
        .select(F.inline(F.transform("wanted", _with_bytes)))
    )
    num_parts = F.least(F.ceil(F.sum("size") / anchor_bytes), F.count("*")).alias(
        "parts"
    )
    skewed_anchors = store(pieces.groupBy("anchor").agg(num_parts).where("parts > 1"))
    runs = store(
        _find_segment_repeats(
            lookup(pieces, skewed_anchors, "anchor").fillna({"parts": 1}), window_size
        )
    )
    repeats = runs.where("copies > 1").select("anchor", "digest", "low", "high")
    if not skewed_anchors.isEmpty():
        source_key = F.struct("anchor", "digest", "low", "copies").alias("key")
        unresolved_runs = runs.where("bytes IS NOT NULL").select(
            source_key, "bytes", "copies"
        )
        cross_part_repeats = _find_repeated_spans(
            unresolved_runs, window_size, slack // _NARROWING_FACTOR, anchor_bytes
        ).where("key.copies = 1")
        repeats = repeats.union(
            cross_part_repeats.selectExpr(
                "key.anchor", "key.digest", "key.low + start", "key.low + end"
            )
        )
    matched_segments = segments.join(repeats, ["anchor", "digest"])
    return matched_segments.selectExpr(
        "key", "start + low AS start", "start + high AS end"
    )


def _with_bytes(segment: Column) -> Column:
    return segment.withField(
        "bytes", F.substring("bytes", segment.start + 1, segment.size)
    ).dropFields("start")


def _find_segment_repeats(pieces: DataFrame, window_size: int) -> DataFrame:
    """Find each segment's runs of windows that repeat within the same anchor and part, flagged with `copies` = 2.

    For anchors with multiple `parts`, also return one occurrence of each distinct window per part, with its `bytes`.
    """
    schema = "anchor long, digest long, low int, high int, copies int, bytes binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def search_block(block: list[tuple]) -> pa.RecordBatch:
        anchors, _, is_split, digests, copies, data = zip(*block)
        runs = zip(
            *(
                column.tolist()
                for column in find_window_runs(data, copies, is_split, window_size)
            )
        )
        output_rows = [
            (
                anchors[i],
                digests[i],
                low,
                high,
                1 + (kind != ALONE),
                None if kind == REPEATED else data[i][low:high],
            )
            for i, low, high, kind in runs
            if kind != ALONE or is_split[i]
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(output_rows, pa.struct(arrow_schema))
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        block, size = [], 0
        for _, part_rows in groupby(rows, itemgetter(0, 1)):
            for row in part_rows:
                block.append(row)
                size += len(row[-1])
            if size >= BLOCK_BYTES:
                yield search_block(block)
                block, size = [], 0
        if block:
            yield search_block(block)

    return (
        pieces.selectExpr(
            "anchor",
            "pmod(digest, parts) AS part",
            "parts > 1",
            "digest",
            "copies",
            "bytes",
        )
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(search_partition, schema)
    )


def _segment_by_anchor(texts: pa.Array, window_size: int, slack: int) -> pa.ListArray:
    """Split each text into runs of windows sharing an anchor. `echoes` flags a possible repeat within a segment."""
    data, offsets = flat_bytes(texts)
    chunk_results = [(np.empty(0, np.int64),) * 3 + (np.empty(0, bool),)]
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1],
            window_size - slack,
        )
        anchors = _sliding_reduce(np.minimum, hashes, 1, slack + 1)
        is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        # An anchor that slides out of the window remains the minimum only if it occurs a second time.
        anchor_repeats = np.append(
            (hashes[: len(anchors) - 1] == anchors[1:]) & ~is_run_start[1:], False
        )
        boundaries = np.concatenate([offsets, offsets - window_size + 1]) - chunk_start
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
        run_starts = np.flatnonzero(is_run_start)
        sizes = np.diff(run_starts, append=len(anchors)) + window_size - 1
        chunk_results.append(
            (
                anchors[run_starts].view(np.int64),
                chunk_start + run_starts,
                sizes,
                np.logical_or.reduceat(anchor_repeats, run_starts),
            )
        )

    anchors, starts, sizes, anchor_repeats = map(np.concatenate, zip(*chunk_results))
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    is_within_text = starts + sizes <= offsets[text_indices + 1]
    fields = [
        anchors,
        (starts - offsets[text_indices]).astype(np.int32),
        sizes.astype(np.int32),
        anchor_repeats,
    ]
    segments = pa.StructArray.from_arrays(
        fields, ["anchor", "start", "size", "echoes"]
    ).filter(is_within_text)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts[is_within_text], offsets).astype(np.int32), segments
    )


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every substring of `width` bytes. `width` must be at least 8."""

    def mix_bits(values: np.ndarray) -> np.ndarray:
        values = values * _HASH_MULTIPLIER
        values ^= values >> 29
        return values

    word_hashes = mix_bits(sliding_integers(data, 8)[: len(data) - 7])
    return _sliding_reduce(
        lambda left, right: mix_bits(left * _HASH_MULTIPLIER + right),
        word_hashes,
        8,
        width,
    )


def _sliding_reduce(
    combine, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width`, at most doubling the width in each step."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values
