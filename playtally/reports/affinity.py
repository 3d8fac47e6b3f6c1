"""Genre affinity and co-occurrence reports. The unknown-genre placeholder is excluded."""

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.text import join_names
from playtally.operators.enrichment import UNKNOWN_GENRE, join_song_attributes
from playtally.scratch import materialize
from playtally.session import get_shuffle_partitions
from playtally.sources.parquet import empty_table


def compute_audience_overlap(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the shared listener count and Jaccard index for each pair of genres.

    Each task multiplies its listener-by-genre matrix by its transpose, which avoids exploding listeners into pairs.
    """

    def count_shared_listeners(batches):
        for batch in batches:
            genres = batch["genres"].flatten().dictionary_encode()
            incidence = np.zeros((batch.num_rows, len(genres.dictionary)))
            incidence[batch["genres"].value_parent_indices(), genres.indices] = 1
            counts = incidence.T @ incidence
            i, j = counts.nonzero()
            names = genres.dictionary
            yield pa.record_batch(
                {
                    "genre_a": names.take(i),
                    "genre_b": names.take(j),
                    "shared": counts[i, j],
                }
            )

    shared_count = F.col("shared_listeners")
    audience_size = F.max(F.when(F.col("genre_a") == F.col("genre_b"), shared_count))
    return (
        _collect_genre_sets(plays, songs, "user_id")
        .mapInArrow(
            count_shared_listeners, "genre_a string, genre_b string, shared double"
        )
        .groupBy("genre_a", "genre_b")
        .agg(F.sum(F.col("shared").cast("bigint")).alias("shared_listeners"))
        .select(
            "genre_a",
            "genre_b",
            audience_size.over(Window.partitionBy("genre_a")).alias("listeners_a"),
            audience_size.over(Window.partitionBy("genre_b")).alias("listeners_b"),
            shared_count,
        )
        .filter("genre_a < genre_b")
        .withColumn(
            "jaccard",
            shared_count / (F.col("listeners_a") + F.col("listeners_b") - shared_count),
        )
    )


def find_frequent_genre_sets(
    plays: DataFrame, songs: DataFrame, min_percent: int = 1, min_baskets: int = 5
) -> DataFrame:
    """Find the genre sets that occur in at least `min_percent` percent of baskets and at least `min_baskets` baskets.

    A basket is the set of genres that one listener played on one day.
    """
    spark = plays.sparkSession
    baskets = materialize(_collect_genre_sets(plays, songs, "user_id", "day"))
    total = baskets.count()
    min_count = max(min_baskets, -(-total * min_percent // 100))
    if min_count > total:
        return empty_table(
            spark, "genres string, set_size int, baskets bigint, support double"
        )

    # FP-growth uses ceil(minSupport * total); subtracting 0.5 keeps the threshold exact despite floating-point error.
    fp = FPGrowth(
        itemsCol="genres",
        minSupport=(min_count - 0.5) / total,
        numPartitions=get_shuffle_partitions(spark),
    )
    return fp.fit(baskets).freqItemsets.select(
        join_names(F.col("items")).alias("genres"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / total).alias("support"),
    )


def _collect_genre_sets(
    plays: DataFrame, songs: DataFrame, *group_keys: str
) -> DataFrame:
    known_genre_plays = join_song_attributes(plays, songs).filter(
        F.col("track_genre") != UNKNOWN_GENRE
    )
    return (
        known_genre_plays.groupBy(*group_keys)
        .agg(F.collect_set("track_genre").alias("genres"))
        .select("genres")
    )
