"""Entry points that run each report against a folder of tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.catalog import build_change_history, song_loads
from playtally.operators.enrichment import select_plays_with_day
from playtally.reports import (
    affinity,
    artificial,
    audience,
    charts,
    estimates,
    genres,
    quality,
    royalties,
)
from playtally.schemas import DATASETS
from playtally.scratch import new_scratch_path
from playtally.sources.parquet import write_snapshot
from playtally.sources.tables import open_tables


def catalog_listening_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily listening time per genre from catalog durations instead of the fixed three minutes."""
    tables = open_tables(spark, folder)
    return genres.compute_catalog_listening_time(tables.plays(), tables.songs())


def genre_period_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up genre KPIs by week and month, including all-genre totals."""
    tables = open_tables(spark, folder)
    return genres.rollup_by_period(tables.plays(), tables.songs())


def genre_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each genre's daily rank, share, day-over-day change and seven-day moving average."""
    tables = open_tables(spark, folder)
    return genres.compute_trends(tables.plays(), tables.songs())


def genre_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each genre's daily play count with its weekday baseline to detect missing or duplicate deliveries."""
    tables = open_tables(spark, folder)
    return genres.detect_volume_anomalies(tables.plays(), tables.songs())


def point_in_time_genre_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily genre metrics for stored and new plays, using the catalog version valid at play time."""
    tables = open_tables(spark, folder)
    history = build_change_history(
        song_loads(tables["raw_songs"], tables["song_updates"])
    )
    return genres.count_point_in_time_listens(
        tables.plays().unionByName(select_plays_with_day(tables.new_plays())), history
    )


def genre_audio_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average audio features per genre and week, weighted by play count."""
    tables = open_tables(spark, folder)
    return genres.compute_audio_profile(tables.plays(), tables.songs())


def listening_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each genre's plays and listeners by weekday and hour."""
    tables = open_tables(spark, folder)
    return genres.aggregate_by_hour(tables.plays(), tables.songs())


def genre_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listeners shared by each pair of genres."""
    tables = open_tables(spark, folder)
    return affinity.compute_audience_overlap(tables.plays(), tables.songs())


def frequent_genre_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of genres that listeners frequently play on the same day."""
    tables = open_tables(spark, folder)
    return affinity.find_frequent_genre_sets(tables.plays(), tables.songs())


def weekly_track_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Build a weekly top 100 track chart with the previous week's position and weeks on the chart."""
    tables = open_tables(spark, folder)
    return charts.build_weekly_chart(tables.plays(), tables.songs())


def trending_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top 20 tracks by listener growth relative to the preceding week."""
    return charts.trending_tracks(open_tables(spark, folder).plays())


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top 10 artists by play count."""
    tables = open_tables(spark, folder)
    return charts.top_artists(tables.plays(), tables.songs())


def artist_royalty_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each artist's monthly revenue share under the pro-rata and user-centric payout models."""
    tables = open_tables(spark, folder)
    return royalties.compute_artist_shares(tables.plays(), tables.songs())


def song_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Report plays, listeners, returning listeners and skips for each catalog song."""
    tables = open_tables(spark, folder)
    return charts.compute_song_performance(tables.plays(), tables.songs())


def tracks_played_next(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between consecutively played tracks, as a basis for autoplay."""
    return charts.count_track_transitions(open_tables(spark, folder).plays())


def daily_time_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily mean and median listening time per user across all genres."""
    return audience.compute_time_per_user(open_tables(spark, folder).plays())


def audience_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily plays, listeners and listening time by country and age group."""
    tables = open_tables(spark, folder)
    return audience.aggregate_by_country_and_age(tables.plays(), tables.users())


def top_genres_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's weekly top 5 genres by play count, compared with their global popularity."""
    tables = open_tables(spark, folder)
    return audience.top_genres_by_country(
        tables.plays(), tables.songs(), tables.users()
    )


def listener_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each listener's activity, listening diversity, favorites and account details."""
    tables = open_tables(spark, folder)
    return audience.profiles(tables.plays(), tables.songs(), tables.users())


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each listener's plays, starting a new session after a gap of more than 30 minutes."""
    return audience.sessions(open_tables(spark, folder).plays())


def active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, weekly and four-week active listeners, with first-time listeners and stickiness."""
    return audience.count_active_listeners(open_tables(spark, folder).plays())


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each weekly signup cohort that listens in each subsequent week."""
    tables = open_tables(spark, folder)
    return audience.compute_cohort_retention(tables.plays(), tables.users())


def detect_artificial_listening(spark: SparkSession, folder: str) -> DataFrame:
    """Flag accounts that inflate the KPIs and charts by looping a track or streaming around the clock."""
    tables = open_tables(spark, folder)
    return artificial.flag_accounts(tables.plays(), tables.songs())


def organic_genre_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily plays and listeners per genre, with and without artificial listening."""
    tables = open_tables(spark, folder)
    return artificial.compute_organic_metrics(tables.plays(), tables.songs())


def approx_unique_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily distinct listeners per genre and overall."""
    tables = open_tables(spark, folder)
    return estimates.estimate_daily_reach(
        estimates.build_listener_sketches(tables.plays(), tables.songs())
    )


def listener_sketch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store a listener sketch per day and genre, then estimate weekly and monthly reach from the sketches alone."""
    tables = open_tables(spark, folder)
    sketches = estimates.build_listener_sketches(tables.plays(), tables.songs())
    return estimates.estimate_period_reach(
        write_snapshot(sketches, new_scratch_path(spark, "sketches"))
    )


def approx_listening_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of weekly listening time per listener in each genre."""
    tables = open_tables(spark, folder)
    return estimates.estimate_listening_quantiles(tables.plays(), tables.songs())


def heavy_hitter_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the tracks that account for at least 0.1% of a week's plays."""
    return estimates.find_heavy_hitters(open_tables(spark, folder).plays())


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rejected, duplicate and retained rows in each delivered play file."""
    return quality.file_load_audit(open_tables(spark, folder)["raw_streams"])


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw input column for nulls, NA tokens, unparseable values and cardinality."""
    tables = open_tables(spark, folder)
    profiles = [
        quality.profile_columns(tables[f"raw_{dataset.name}"], dataset)
        for dataset in DATASETS
    ]
    return reduce(DataFrame.unionByName, profiles)


def cross_file_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find plays that the KPIs overcount because they were delivered or stored more than once."""
    tables = open_tables(spark, folder)
    return quality.find_duplicate_plays(tables["play_history"], tables.new_plays())


def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find tracks with conflicting genres or titles, with the values cleaning retains and the affected play count."""
    tables = open_tables(spark, folder)
    return quality.find_catalog_conflicts(tables["raw_songs"], tables.plays())


def unmatched_references(spark: SparkSession, folder: str) -> DataFrame:
    """Report referenced track and user IDs missing from the cleaned dimensions, and whether cleaning dropped them."""
    tables = open_tables(spark, folder)
    return quality.find_unmatched_ids(
        tables.plays(), tables["raw_songs"], tables["raw_users"]
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the delay in days between play time and load time, to show when a day's KPIs stabilize."""
    tables = open_tables(spark, folder)
    return quality.summarize_late_arrivals(
        tables["play_history"], tables["archive_files"]
    )


def reconcile_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the play store with the archive to find incomplete, empty and duplicate loads."""
    tables = open_tables(spark, folder)
    return quality.reconcile_archive(tables["play_history"], tables["archive_files"])
