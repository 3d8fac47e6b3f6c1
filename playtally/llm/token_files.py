"""Store a corpus as a single Huffman-coded stream of token ids, in files written and read in parallel.

A token folder holds two Parquet tables, so writes use Spark's commit protocol on any storage backend:

- `chunks`: the stream, one file per `part`, sorted by ascending `doc_id`. Each row holds whole documents: their
  `doc_ids` and `lengths`, the `first_token` offset within the part, the encoded ids as `payload`, and the bit offset
  of each block as `checkpoints`. Blocks can be decoded independently.
- `header`: a single row, written last. It holds the `code_lengths` that define the canonical code, `block_tokens`,
  and the stream offset of each part as `part_starts`.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playtally import storage
from playtally.llm.arrays import binary_array, flat_bytes, lengths_to_offsets
from playtally.llm.corpus import store, limit_arrow_batch_size, vocabulary_file
from playtally.llm.huffman import CanonicalCode, code_lengths
from playtally.llm.tokenizing import id_type, tokenize
from playtally.scratch import scratch_scope

# Target number of tokens per chunk. Documents are never split, so a longer one produces a larger chunk.
CHUNK_TOKENS = 1 << 18

_CHUNK_SCHEMA = "part int, first_token long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, payload binary"

# The payload is incompressible, and small row groups keep reader memory usage low.
_CHUNK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    *,
    end_id: int,
    tokenizer_file: str | Path | None = None,
    max_code_bits: int = 20,
    block_tokens: int = 256,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to a new folder with a Huffman code fitted to the corpus.

    A null or empty text produces only `end_id`. Null `doc_id`s sort first, and rows sharing a `doc_id` are ordered by
    the hash of their token ids. Empty input produces a valid folder with an empty stream.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(
        tokenizer_file or vocabulary_file("byte_bpe_50k.json")
    ).read_text(encoding="utf-8")
    vocabulary_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    chunk_folder = storage.join(folder, "chunks")
    with scratch_scope(spark):
        tokens = store(tokenize(docs, tokenizer_json, end_id, id_type(vocabulary_size)))
        lengths = code_lengths(_count_token_ids(tokens, vocabulary_size), max_code_bits)
        _encode_chunks(tokens, lengths, block_tokens).write.options(
            **_CHUNK_WRITE_OPTIONS
        ).parquet(chunk_folder)

    chunk_end = F.aggregate(
        "lengths", F.col("first_token"), lambda total, length: total + length
    )
    part_sizes = dict(
        spark.read.schema(_CHUNK_SCHEMA)
        .parquet(chunk_folder)
        .groupBy("part")
        .agg(F.max(chunk_end))
        .collect()
    )
    part_starts = lengths_to_offsets(
        [part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))]
    )
    header = pa.table(
        {
            "code_lengths": [lengths.tobytes()],
            "block_tokens": [block_tokens],
            "part_starts": [part_starts],
        }
    )
    spark.createDataFrame(header).write.parquet(storage.join(folder, "header"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, stream offset `start`, `n_tokens`, and `ids` as little-endian uint32."""
    limit_arrow_batch_size(spark)
    lengths, block_tokens, part_starts = spark.read.parquet(
        storage.join(folder, "header")
    ).first()

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(np.frombuffer(lengths, np.uint8))
        for batch in batches:
            for chunk in batch.to_struct_array():
                offsets = lengths_to_offsets(chunk["lengths"].values.to_numpy())
                checkpoints = chunk["checkpoints"].values.to_numpy()
                ids = code.decode(
                    chunk["payload"].as_py(),
                    checkpoints,
                    block_tokens,
                    int(offsets[-1]),
                )
                starts = (
                    part_starts[chunk["part"].as_py()]
                    + chunk["first_token"].as_py()
                    + offsets[:-1]
                )
                columns = [
                    chunk["doc_ids"].values,
                    starts,
                    chunk["lengths"].values,
                    binary_array(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    chunks = spark.read.schema(_CHUNK_SCHEMA).parquet(storage.join(folder, "chunks"))
    return chunks.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_token_ids(tokens: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count the occurrences of each token id across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                flat_bytes(batch["ids"])[0].view(id_type(vocabulary_size)),
                minlength=vocabulary_size,
            )
        yield pa.record_batch([np.flatnonzero(counts), counts[counts > 0]], ["id", "n"])

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_chunks(
    tokens: DataFrame, lengths: np.ndarray, block_tokens: int
) -> DataFrame:
    """Range-partition and sort the documents, then Huffman-encode each partition's ids one chunk at a time."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, tokens_written = CanonicalCode(lengths), 0
        for batch in batches:
            data, offsets = flat_bytes(batch["ids"])
            ids = data.view(id_type(len(lengths)))
            offsets = offsets // ids.itemsize
            chunk_starts = np.flatnonzero(
                np.diff(offsets[:-1] // CHUNK_TOKENS, prepend=-1)
            )
            for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
                payload, checkpoints = code.encode(
                    ids[offsets[start] : offsets[end]], block_tokens
                )
                chunk = {
                    "part": batch["part"][:1],
                    "first_token": [tokens_written + offsets[start]],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, end - start], batch["doc_id"][start:end]
                    ),
                    "lengths": [np.diff(offsets[start : end + 1])],
                    "checkpoints": [checkpoints],
                    "payload": [payload],
                }
                yield pa.RecordBatch.from_pydict(chunk)
            tokens_written += len(ids)

    sort_keys = [F.col("doc_id"), F.col("ids_hash")]
    sorted_docs = (
        tokens.withColumn("ids_hash", F.xxhash64("ids"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_docs.select(
        F.spark_partition_id().alias("part"), "doc_id", "ids"
    ).mapInArrow(encode_partition, _CHUNK_SCHEMA)
