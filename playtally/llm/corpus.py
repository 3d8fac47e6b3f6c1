"""Column expressions and DataFrame helpers shared by the corpus operators."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.scratch import materialize

# Vectorised code needs many times a batch's size in memory, so text batches stay far below Spark's 64 MB default.
ARROW_BATCH_BYTES = 4 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_STORE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so all operators read text the same way."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key() -> Column:
    """Return a composite key of id and text hash, which identifies a document even if its id is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with temporary columns."""
    return F.struct(docs["*"]).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise recompute it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def concat_bytes(pieces: Column) -> Column:
    """Concatenate an array of binary values in linear time. The casts neither validate nor modify the bytes."""
    return F.array_join(pieces.cast("array<string>"), "").cast("binary")


def store(df: DataFrame) -> DataFrame:
    """Materialise an intermediate DataFrame in the shared directory and clean up its shuffle files.

    A multi-step job then needs only enough local disk for its largest step, and losing an executor only requires
    recomputing that executor's share of the current step.
    """
    conf = df.sparkSession.conf
    previous_conf = {name: conf.get(name) for name in _STORE_CONF}
    try:
        for name, value in _STORE_CONF.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in previous_conf.items():
            conf.set(name, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def vocabulary_file(name: str) -> Path:
    """Return the path of a file in the directory given by the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / name
