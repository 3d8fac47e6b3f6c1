"""Data quality reports on delivered, rejected, duplicate, missing and late-arriving records."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.dates import event_day
from playtally.functions.parsing import parse
from playtally.functions.paths import base_name
from playtally.functions.text import is_missing
from playtally.operators.cleaning import clean_songs, clean_users, parse_rows
from playtally.operators.enrichment import select_plays_with_day
from playtally.schemas import PLAY_KEY, PLAYS, SONGS, USERS, Dataset


def file_load_audit(raw_plays: DataFrame) -> DataFrame:
    """Report rejected, duplicate and retained row counts and the event time range for each source file."""
    valid_listen_time = F.col("kept_time")
    return (
        parse_rows(raw_plays, PLAYS, ["source_file"])
        .groupBy("source_file", *PLAY_KEY)
        .count()
        .withColumn(
            "kept_time",
            F.expr("if(user_id IS NULL OR track_id IS NULL, NULL, listen_time)"),
        )
        .groupBy("source_file")
        .agg(
            F.sum("count").alias("rows_read"),
            F.sum(
                F.when(valid_listen_time.isNull(), F.col("count")).otherwise(0)
            ).alias("rows_rejected"),
            F.sum(
                F.when(valid_listen_time.isNotNull(), F.col("count") - 1).otherwise(0)
            ).alias("rows_repeated"),
            F.count(valid_listen_time).alias("rows_kept"),
            F.min(valid_listen_time).alias("first_listen"),
            F.max(valid_listen_time).alias("last_listen"),
            F.count_distinct(event_day("kept_time")).alias("days_touched"),
        )
    )


def profile_columns(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Profile each column of a dataset for nulls, NA tokens, unparseable values, cardinality and maximum length.

    Values are aggregated first, so each distinct value is parsed only once.
    """
    value = F.col("value")
    rule = F.lit(list(dataset.rules.values()))[F.col("index")]
    distinct_rules = sorted(set(dataset.rules.values()))
    fails_parsing = F.coalesce(
        *[
            F.when(rule == name, parse("value", name).isNull())
            for name in distinct_rules
        ]
    )
    conditions = {
        "total_rows": F.lit(True),
        "null_values": value.isNull(),
        "na_values": value.isNotNull() & is_missing("value"),
        "unparseable_values": ~is_missing("value") & fails_parsing,
    }
    # Add a placeholder row per column so that every column is reported even if the dataset is empty.
    column_indexes = raw_df.sparkSession.range(
        len(dataset.columns), numPartitions=1
    ).selectExpr("int(id) AS index")
    return (
        raw_df.select(F.posexplode(F.array(*dataset.columns)).alias("index", "value"))
        .groupBy("index", "value")
        .count()
        .unionByName(column_indexes, allowMissingColumns=True)
        .groupBy(
            F.lit(dataset.name).alias("dataset"),
            F.lit(dataset.columns)[F.col("index")].alias("column_name"),
        )
        .agg(
            *[
                F.coalesce(F.sum(F.when(cond, F.col("count"))), F.lit(0)).alias(name)
                for name, cond in conditions.items()
            ],
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def find_duplicate_plays(*play_dfs: DataFrame) -> DataFrame:
    """Find duplicate plays within and across the given tables. These duplicates inflate the KPIs."""
    all_plays = reduce(
        DataFrame.unionByName,
        (select_plays_with_day(df, "source_file") for df in play_dfs),
    )
    return (
        all_plays.groupBy(*PLAY_KEY, "source_file")
        .count()
        .groupBy(*PLAY_KEY)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("files"),
            F.min("source_file").alias("first_file"),
        )
        .filter("copies > 1")
    )


def find_catalog_conflicts(raw_songs: DataFrame, plays: DataFrame) -> DataFrame:
    """Find tracks with conflicting genres or titles, with the values cleaning retains and the affected play count."""
    conflicts = (
        parse_rows(raw_songs, SONGS)
        .filter(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(
            F.count("*").alias("catalog_rows"),
            # Wrap in a struct so that null counts as a distinct value.
            F.count_distinct(F.struct("track_genre")).alias("genres"),
            F.count_distinct(F.struct("track_name")).alias("titles"),
        )
        .filter("genres > 1 OR titles > 1")
    )
    cleaned = clean_songs(raw_songs).selectExpr(
        "track_id", "track_genre AS kept_genre", "track_name AS kept_title"
    )
    play_counts = plays.groupBy("track_id").agg(F.count("*").alias("plays"))
    return (
        conflicts.join(cleaned, "track_id", "left")
        .join(play_counts, "track_id", "left")
        .fillna({"plays": 0})
    )


def find_unmatched_ids(
    plays: DataFrame, raw_songs: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Find track and user IDs in `plays` that are missing from the cleaned dimensions.

    `cause` is `dropped` if the ID is in the raw dimension but was removed by cleaning, otherwise `never_listed`.
    """

    def find_orphans(
        kind: str, key: str, cleaned_dim: DataFrame, raw_dim: DataFrame
    ) -> DataFrame:
        known_ids = (
            cleaned_dim.selectExpr(key, "true AS kept")
            .union(raw_dim.selectExpr(key, "false"))
            .dropna()
        )
        # Use a single aggregation, since joins would make a task hold all of their sort buffers at once.
        return (
            plays.select(key, "listen_time")
            .unionByName(known_ids, allowMissingColumns=True)
            .groupBy(key)
            .agg(
                F.count_if(F.isnull("kept")).alias("plays"),
                F.min("listen_time").alias("first_listen"),
                F.max("listen_time").alias("last_listen"),
                F.max("kept").alias("kept"),
            )
            .filter("plays > 0 AND kept IS NOT TRUE")
            .withColumn(
                "cause", F.when(F.isnull("kept"), "never_listed").otherwise("dropped")
            )
            .withColumns({"kind": F.lit(kind), "missing_id": F.col(key).cast("string")})
            .select(
                "kind", "missing_id", "cause", "plays", "first_listen", "last_listen"
            )
        )

    tracks = find_orphans(
        "track", "track_id", clean_songs(raw_songs), parse_rows(raw_songs, SONGS)
    )
    return tracks.unionByName(
        find_orphans(
            "user", "user_id", clean_users(raw_users), parse_rows(raw_users, USERS)
        )
    )


def summarize_late_arrivals(
    stored_plays: DataFrame, archive_files: DataFrame
) -> DataFrame:
    """Count plays by event day and load delay in days, with the cumulative share of each day's plays loaded."""
    day_window = Window.partitionBy("day")
    cumulative_plays = F.sum("plays").over(
        day_window.orderBy(F.asc_nulls_last("days_late"))
    )
    loaded_share = F.when(
        F.col("days_late").isNotNull(),
        cumulative_plays / F.sum("plays").over(day_window),
    )
    return (
        select_plays_with_day(stored_plays, "source_file")
        .groupBy(F.col("source_file").alias("file_name"), "day")
        .count()
        .join(_count_archive_copies(archive_files), "file_name", "left")
        .groupBy(
            "day", F.datediff(event_day("first_archived"), "day").alias("days_late")
        )
        .agg(F.sum("count").alias("plays"))
        .withColumn("loaded_share", loaded_share)
    )


def reconcile_archive(stored_plays: DataFrame, archive_files: DataFrame) -> DataFrame:
    """Reconcile the play store with the archive by file name. `status` flags incomplete or duplicate loads."""
    loads = (
        stored_plays.groupBy(F.col("source_file").alias("file_name"), *PLAY_KEY)
        .count()
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("stored_rows"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
        )
    )
    status = (
        F.when(F.col("archive_copies") == 0, "not_archived")
        .when(F.col("stored_rows") == 0, "no_rows")
        .when(F.col("archive_copies") > 1, "archived_again")
        .otherwise("ok")
    )
    joined = loads.join(
        _count_archive_copies(archive_files).filter(F.col("file_name") != ""),
        "file_name",
        "full",
    )
    return joined.fillna(0).withColumn("status", status)


def _count_archive_copies(archive_files: DataFrame) -> DataFrame:
    return archive_files.groupBy(base_name("object_key").alias("file_name")).agg(
        F.count("*").alias("archive_copies"),
        F.min("modified_at").alias("first_archived"),
    )
