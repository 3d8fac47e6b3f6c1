"""Group re-releases of the same recording so that their plays can be counted together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.graphs import connected_components
from playtally.operators.joins import lookup
from playtally.scratch import materialize


def recording_groups(songs: DataFrame, plays: DataFrame) -> DataFrame:
    """Return each song's group id (the smallest track id in the group), with the group's size and total plays.

    Songs by the same artists match if they have the same title, or the same duration and tempo. Groups are
    the connected components of these matches.
    """
    songs = materialize(
        songs.select("track_id", "artists", "track_name", "duration_ms", "tempo")
    )
    with_artists = songs.filter(F.col("artists") != "")
    with_audio = with_artists.filter("duration_ms > 0 AND tempo IS NOT NULL")
    title_edges = _link_to_min_track_id(with_artists, ["artists", "track_name"])
    audio_edges = _link_to_min_track_id(with_audio, ["artists", "duration_ms", "tempo"])
    components = connected_components(
        title_edges.unionByName(audio_edges)
    ).withColumnRenamed("node", "track_id")

    members = materialize(
        songs.join(components, "track_id", "left")
        .join(plays.groupBy("track_id").count(), "track_id", "left")
        .selectExpr(
            "track_id",
            "coalesce(parent, track_id) AS group_id",
            "coalesce(count, 0) AS plays",
        )
    )
    totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("plays").alias("group_plays")
    )
    return lookup(members, totals, "group_id", "inner").select(
        "track_id", "group_id", "group_size", "group_plays"
    )


def _link_to_min_track_id(songs: DataFrame, keys: list[str]) -> DataFrame:
    """Link each song to the smallest track id with the same `keys`, connecting matches without generating all pairs."""
    groups = (
        songs.groupBy(*keys)
        .agg(F.min("track_id").alias("parent"), F.count("*").alias("songs"))
        .filter("songs > 1")
    )
    linked = lookup(songs, groups, keys, "inner")
    return linked.select(F.col("track_id").alias("node"), "parent").filter(
        "node != parent"
    )
