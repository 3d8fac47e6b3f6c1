"""Five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes a SparkSession, the previous stage's output and the table directory. Every stage except the last
preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import byte_bpe
from playtally.llm.corpus import store, sanitize_text
from playtally.llm.jaccard_join import drop_near_duplicates
from playtally.llm.language_id import fit_language_model, keep_languages
from playtally.llm.mixing import mix_sources
from playtally.llm.queries import read_table
from playtally.llm.secret_scan import redact_secrets


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents with no letters or no majority language."""
    return keep_languages(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID in each cluster and all documents with a null ID."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials found in only one or a few sources and recompute `n_chars`. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources at the same total size: downsample large ones and upsample small ones by at most 2x."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document into `ids`; `round_trip` flags whether they decode to the text. Null text has no IDs."""
    ranks = byte_bpe.read_ranks()
    encoded_df = byte_bpe.encode(docs, ranks).withColumn(
        "pieces", byte_bpe.piece_table(spark, ranks)
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        (
            byte_bpe.decode(F.col("ids"), F.col("pieces"))
            == sanitize_text().cast("binary")
        ).alias("round_trip"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
