"""Queries that apply each corpus operator to a whole table. Each takes a SparkSession and a Parquet data directory."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import storage
from playtally.llm import byte_bpe
from playtally.llm.html_text import extract_text
from playtally.llm.jaccard_join import near_duplicate_components
from playtally.llm.language_id import fit_language_model, identify_languages
from playtally.llm.mixing import mixing_schedule
from playtally.llm.repeats import remove_repeats
from playtally.llm.token_files import read_token_files, write_token_files
from playtally.llm.vector_search import build_index, probes_for_recall, search
from playtally.scratch import new_scratch_path
from playtally.session import ensure_parallelism

END_OF_DOCUMENT_ID = 2
HELD_OUT_FOLDS = 5
QUERY_EVERY = 50
NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, repartitioning it across the cores if it is a single small file."""
    table = spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))
    return ensure_parallelism(table)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_path, end_id=END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mixing schedule with near-uniform source weights and a token budget equal to the corpus size."""
    return mixing_schedule(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents marked `held_out` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return search(
        index, queries, NEIGHBOURS, probes_for_recall(index, queries, NEIGHBOURS)
    ).drop("probe")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes."""

    @F.arrow_udf("string")
    def hash_token_ids(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch
            ],
            pa.string(),
        )

    ranks, ids = byte_bpe.read_ranks(), F.col("ids")
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return encoded.withColumn("pieces", byte_bpe.piece_table(spark, ranks)).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        hash_token_ids(ids).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(ids, F.col("pieces")), 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings. Return per-document removal counts and a digest of what remains."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
