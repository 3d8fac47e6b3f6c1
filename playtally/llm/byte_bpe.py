"""Byte-level BPE implemented as Spark expressions, producing the same token ids as tiktoken for the same ranks.

Each word starts as an array of bytes. A fold repeatedly merges the adjacent pair with the lowest rank, looked up in
a constant map, until no pair has a rank. Words that recur in the corpus are encoded once, up front, into a dictionary
of bounded size; all other words are encoded inline. Documents are never shuffled.
"""

import base64
import heapq
import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.arrays import binary_array, flat_bytes, concat_ranges
from playtally.llm.corpus import (
    concat_bytes,
    store,
    limit_arrow_batch_size,
    vocabulary_file,
    sanitize_text,
)
from playtally.llm.spacing import split_into_chunks, join_into_runs

# Pre-tokenisation pattern of the 50k byte-level vocabularies, with the most common alternative tried first.
SPLIT_PATTERN = (
    r""" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Fast path: most chunks of prose have this form, which every common pattern treats as a single word.
_PLAIN_WORD = "^ [A-Za-z][a-z]*$"

# Number of batches over which a task pre-aggregates word counts before emitting them.
_BATCHES_PER_COUNT = 8

# The fold is quadratic in word length, so longer words use an equivalent heap-based merge in Python.
MAX_SQL_WORD_BYTES = 512

# Spark map lookups are linear scans, so the ranks are bucketed by checksum into this many small maps.
_NUM_RANK_MAPS = 16_384

# The fold packs each piece into one integer: (rank of its merge with the next piece) * `_POSITION_RADIX` + start offset.
_POSITION_RADIX = 1 << MAX_SQL_WORD_BYTES.bit_length()
_NO_RANK = 1 << 32

# Estimated task memory per dictionary entry: a fixed overhead, plus a cost per byte of the word.
_ENTRY_BYTES, _BYTES_PER_BYTE = 24, 3
_DICTIONARY_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})

Ranks = dict[bytes, int]


def read_ranks(rank_file: str | Path | None = None) -> Ranks:
    """Read the piece-to-rank mapping from a `.tiktoken` file. A piece's rank is also its token id."""
    lines = (
        Path(rank_file or vocabulary_file("byte_bpe_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(piece): int(rank)
        for piece, rank in map(bytes.split, filter(None, lines))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a rank for every single byte")
    return ranks


def encode(
    docs: DataFrame,
    ranks: Ranks,
    *,
    pattern: str = SPLIT_PATTERN,
    dictionary_bytes: int = 96 << 20,
) -> DataFrame:
    """Add an `ids` column with the token ids of each text, replacing any existing column of that name.

    Null or empty text yields no ids, and special tokens are encoded as ordinary text. Like the patterns of all common
    vocabularies, `pattern` must cover the entire text, have no capture groups, split wherever `spacing` does, and keep
    a space together with a following lower-case or capitalised word. `dictionary_bytes` limits the per-task memory of
    the frequent-word dictionary; it affects performance but never the ids.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    rank_maps = _rank_maps(spark, ranks)
    frequent_words = _frequent_words(docs, pattern, dictionary_bytes).withColumn(
        "maps", rank_maps
    )
    dictionary = frequent_words.select(
        "word", _bpe_merge(F.col("word"), F.col("maps")).alias("ids")
    )
    packed_batches = [
        bytes(blob)
        for (blob,) in dictionary.mapInArrow(_pack_dictionary, "pack binary").collect()
    ]
    broadcast = spark.sparkContext.broadcast({"packed": packed_batches, "ranks": ranks})

    @F.arrow_udf("array<struct<ids: array<int>, word: string>>")
    def encode_known_words(texts: pa.Array) -> pa.Array:
        # Python workers cache broadcast values across tasks, so each worker unpacks the dictionary only once.
        if "dictionary" not in broadcast.value:
            broadcast.value["dictionary"] = _unpack_dictionary(
                broadcast.value["packed"]
            )
        return _encode_known_runs(
            *_pretokenize(texts, pattern),
            *broadcast.value["dictionary"],
            broadcast.value["ranks"],
        )

    maps_col = f"maps_{uuid.uuid4().hex}"
    runs = docs.withColumn("ids", encode_known_words(sanitize_text())).withColumn(
        maps_col, rank_maps
    )
    token_ids = F.flatten(
        F.transform(
            "ids", lambda run: F.concat(run.ids, _bpe_merge(run.word, F.col(maps_col)))
        )
    )
    # The explode stops the optimiser from inlining the merges into every downstream expression that references the ids.
    return (
        runs.withColumn("ids", token_ids)
        .drop(maps_col)
        .withColumn("ids", F.explode(F.array("ids")))
    )


def decode(ids: Column, ranks: Ranks | Column) -> Column:
    """Decode an array of token ids to bytes, skipping null and unknown ids.

    A `ranks` dict is embedded in the query plan as a literal. For a large vocabulary, add its `piece_table` as a
    column and pass that column instead, which uses far less application memory.
    """
    if not isinstance(ranks, Column):
        base64_pieces = [
            piece and base64.b64encode(piece).decode() for piece in _pieces_by_id(ranks)
        ]
        ranks = F.from_json(
            F.lit(json.dumps(base64_pieces, separators=(",", ":"))), "array<binary>"
        ).cast("array<string>")
    return concat_bytes(F.transform(ids, lambda token_id: F.get(ranks, token_id)))


def piece_table(spark: SparkSession, ranks: Ranks) -> Column:
    """Return the vocabulary pieces, indexed by token id, as a scalar subquery for `decode`.

    To avoid copying it into every row, add it as a column just before the decoding `select` and reference it only once.
    """
    pieces = pa.array([_pieces_by_id(ranks)], pa.list_(pa.binary()))
    return (
        spark.createDataFrame(pa.table({"pieces": pieces}))
        .select(F.col("pieces").cast("array<string>"))
        .scalar()
    )


def _pieces_by_id(ranks: Ranks) -> list[bytes | None]:
    pieces = {rank: piece for piece, rank in ranks.items()}
    return [pieces.get(rank) or None for rank in range(max(pieces) + 1)]


def _rank_maps(spark: SparkSession, ranks: Ranks) -> Column:
    """Return the bucketed rank maps as a scalar subquery, with keys decoded as Latin-1 (one character per byte).

    A literal would be printed in full in every plan description, which the session retains. Higher-order functions
    do not accept subqueries, so add the result as a column and reference it once to have Spark inline it.
    """
    buckets = [[] for _ in range(_NUM_RANK_MAPS)]
    for piece, rank in ranks.items():
        key = piece.decode("latin-1")
        buckets[zlib.crc32(key.encode()) % _NUM_RANK_MAPS].append((key, rank))
    table = pa.table(
        {"maps": pa.array([buckets], pa.list_(pa.map_(pa.string(), pa.int32())))}
    )
    return spark.createDataFrame(table).scalar()


def _bpe_merge(word: Column, rank_maps: Column) -> Column:
    """Encode a word as token ids. The smallest packed piece marks the leftmost lowest-ranked pair, which merges next."""

    def encode_word(latin1_word: Column, maps: Column) -> Column:
        def lookup_rank(start_piece: Column, end_piece: Column) -> Column:
            start, end = (
                piece.bitwiseAND(_POSITION_RADIX - 1).cast("int")
                for piece in (start_piece, end_piece)
            )
            key = F.substring(latin1_word, start + 1, end - start)
            return F.try_element_at(
                F.get(maps, F.crc32(key).bitwiseAND(_NUM_RANK_MAPS - 1).cast("int")),
                key,
            )

        def pack_piece(piece: Column, pair_end: Column) -> Column:
            return piece.bitwiseAND(_POSITION_RADIX - 1) + _POSITION_RADIX * F.coalesce(
                lookup_rank(piece, pair_end), F.lit(_NO_RANK)
            )

        def merge_at(pieces: Column, index: Column) -> Column:
            changed_indices = F.when(index > 0, F.array(index - 1, index)).otherwise(
                F.array(index)
            )
            return F.concat(
                F.slice(pieces, 1, F.greatest(index - 1, F.lit(0))),
                F.transform(
                    changed_indices,
                    lambda i: pack_piece(F.get(pieces, i), F.get(pieces, i + 3)),
                ),
                F.slice(pieces, index + 3, _POSITION_RADIX),
            )

        def try_merge(pieces: Column, best: Column) -> Column:
            # Inside a lambda, counting the preceding pieces is several times faster than `array_position`.
            preceding = F.filter(
                pieces,
                lambda piece: piece.bitwiseAND(_POSITION_RADIX - 1)
                < best.bitwiseAND(_POSITION_RADIX - 1),
            )
            return F.when(
                best < _NO_RANK * _POSITION_RADIX,
                F.aggregate(F.array(F.size(preceding)), pieces, merge_at),
            )

        def merge_best_pair(pieces: Column, _: Column) -> Column:
            return F.coalesce(
                F.aggregate(F.array(F.array_min(pieces)), pieces, try_merge), pieces
            )

        def to_token_ids(pieces: Column) -> Column:
            return F.transform(
                F.slice(pieces, 2, _POSITION_RADIX),
                lambda next_piece, i: lookup_rank(F.get(pieces, i), next_piece),
            )

        # Start with one piece per byte, plus an empty sentinel at the end.
        starts = F.sequence(F.lit(0), F.length(latin1_word))
        byte_pieces = F.transform(
            starts,
            lambda start: pack_piece(
                start, F.when(start + 2 <= F.length(latin1_word), start + 2)
            ),
        )
        return F.aggregate(starts, byte_pieces, merge_best_pair, to_token_ids)

    return F.zip_with(
        F.array(F.decode(word.cast("binary"), "ISO-8859-1")),
        F.array(rank_maps),
        encode_word,
    )[0]


def _pretokenize(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pattern matches, each match's index into them, and each text's offset into those indices."""
    chunks, text_offsets = split_into_chunks(texts)
    data, offsets = flat_bytes(chunks.dictionary)
    non_plain_indices = np.flatnonzero(
        pc.invert(pc.match_substring_regex(chunks.dictionary, _PLAIN_WORD))
    )
    matches = map(
        regex.compile(pattern).findall,
        join_into_runs(chunks.dictionary.take(non_plain_indices)),
    )
    _, match_offsets = flat_bytes(
        pa.array([word for run_matches in matches for word in run_matches], pa.string())
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[
        concat_ranges(offsets[non_plain_indices], np.diff(offsets)[non_plain_indices])[
            match_offsets[:-1]
        ]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    words = binary_array(data, boundaries).cast(pa.string()).dictionary_encode()
    word_offsets = np.searchsorted(boundaries, offsets).astype(np.int32)
    word_indices = pa.ListArray.from_arrays(word_offsets, words.indices).take(
        chunks.indices
    )
    return (
        words.dictionary,
        word_indices.values.to_numpy(),
        word_indices.offsets.to_numpy()[text_offsets],
    )


def _frequent_words(docs: DataFrame, pattern: str, dictionary_bytes: int) -> DataFrame:
    """Return the recurring words in the highest frequency bands that together fit within `dictionary_bytes`."""

    def count_batch_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        distinct_words, indices, _ = _pretokenize(batch["text"], pattern)
        return pa.record_batch([distinct_words, np.bincount(indices)], ["word", "uses"])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_counts in map(
            pa.Table.from_batches,
            batched(map(count_batch_words, batches), _BATCHES_PER_COUNT),
        ):
            words = batch_counts["word"].combine_chunks().dictionary_encode()
            counts = np.bincount(words.indices, batch_counts["uses"]).astype(np.int64)
            yield pa.record_batch([words.dictionary, counts], ["word", "uses"])
        pa.default_memory_pool().release_unused()

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_words, "word string, uses long"
    )
    word_bytes = F.octet_length("word")
    band = F.floor(4 * F.log2("count")).alias("band")
    word_counts = (
        partial_counts.where(word_bytes <= MAX_SQL_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("count"))
    )
    recurring = store(word_counts.where("count > 1").select("word", band))
    band_sizes = sorted(
        recurring.groupBy("band")
        .agg(F.sum(_ENTRY_BYTES + _BYTES_PER_BYTE * word_bytes))
        .collect(),
        reverse=True,
    )
    cumulative_bytes = np.cumsum([band_bytes for _, band_bytes in band_sizes])
    selected_bands = [
        band
        for (band, _), total in zip(band_sizes, cumulative_bytes)
        if total <= dictionary_bytes
    ]
    return recurring.where(F.col("band").isin(selected_bands)).select("word")


def _hash_words(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def _pack_dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch of dictionary entries to a compressed Arrow IPC blob that only executors need to unpack."""
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, _DICTIONARY_SCHEMA, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(batch.cast(_DICTIONARY_SCHEMA))
        yield pa.record_batch([[sink.getvalue().to_pybytes()]], ["pack"])


def _unpack_dictionary(
    packed_batches: list[bytes],
) -> tuple[np.ndarray, pa.Array, pa.ListArray]:
    """Deserialise the dictionary into its word hashes, words and token ids, sorted by ascending hash."""
    entries = pa.Table.from_batches(
        [pa.ipc.open_stream(blob).read_next_batch() for blob in packed_batches],
        _DICTIONARY_SCHEMA,
    )
    hashes = np.concatenate(
        [np.empty(0, np.uint64), *map(_hash_words, entries["word"].chunks)]
    )
    order = np.argsort(hashes)
    words, ids = (column.combine_chunks().take(order) for column in entries.columns)
    del entries
    pa.default_memory_pool().release_unused()
    return hashes[order], words, ids


def _encode_known_runs(
    distinct_words: pa.Array,
    indices: np.ndarray,
    text_offsets: np.ndarray,
    known_hashes: np.ndarray,
    known_words: pa.Array,
    known_ids: pa.ListArray,
    ranks: Ranks,
) -> pa.ListArray:
    """Split each text into runs: the ids of consecutive known words, then one unencoded word (empty in the last run)."""
    entry_indices = (
        np.searchsorted(known_hashes, _hash_words(distinct_words), "right") - 1
    )
    is_known = pc.equal(
        known_words.take(pa.array(entry_indices, mask=entry_indices < 0)),
        distinct_words,
    ).fill_null(False)
    entry_indices[~is_known.to_numpy(zero_copy_only=False)] = -1
    is_long = pc.binary_length(distinct_words).to_numpy() > MAX_SQL_WORD_BYTES
    long_ids = [
        _bpe_merge_with_heap(word.encode(), ranks)
        for word in distinct_words.filter(is_long).to_pylist()
    ]
    ids = pa.concat_arrays(
        [
            known_ids.take(pa.array(entry_indices, mask=entry_indices < 0)),
            pa.array(long_ids, known_ids.type),
        ]
    )
    ids = ids.take(
        np.where(
            is_long,
            len(distinct_words) + np.cumsum(is_long) - 1,
            np.arange(len(distinct_words)),
        )[indices]
    )

    unknown_positions = np.flatnonzero(((entry_indices < 0) & ~is_long)[indices])
    unknown_offsets = np.searchsorted(unknown_positions, text_offsets)
    run_ends = np.insert(unknown_positions, unknown_offsets[1:], text_offsets[1:])
    run_ids = pa.ListArray.from_arrays(
        ids.offsets.take(np.concatenate([[0], run_ends])), ids.values
    )
    run_word_indices = np.insert(indices[unknown_positions], unknown_offsets[1:], -1)
    run_words = distinct_words.take(
        pa.array(run_word_indices, mask=run_word_indices < 0)
    ).fill_null("")
    runs = pa.StructArray.from_arrays([run_ids, run_words], ["ids", "word"])
    return pa.ListArray.from_arrays(
        (unknown_offsets + np.arange(len(text_offsets))).astype(np.int32), runs
    )


def _bpe_merge_with_heap(word: bytes, ranks: Ranks) -> list[int]:
    """Compute the same ids as `_bpe_merge` with a heap. `ends` is indexed by start offset, and 0 where no piece starts."""
    ends = [*range(1, len(word) + 1), 0]
    prev_starts = list(range(-1, len(word)))
    heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (end := ends[ends[start]]) and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word)):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if (middle := ends[start]) and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
