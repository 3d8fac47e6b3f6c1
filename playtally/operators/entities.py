"""Build song, user and play items for a single keyed table, with `record_type` as the discriminator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.keys import entity_key, stream_key
from playtally.operators.columns import filter_record_type, tag_record_type
from playtally.schemas import PLAYS, SONGS, USERS


def build_dimension_entities(songs: DataFrame, users: DataFrame) -> DataFrame:
    """Add a `uuid` to cleaned songs and users and union them, keeping the columns of both."""
    keyed_songs = songs.withColumn("uuid", entity_key(SONGS.record_type, "track_id"))
    keyed_users = users.withColumn("uuid", entity_key(USERS.record_type, "user_id"))
    return keyed_songs.unionByName(keyed_users, allowMissingColumns=True)


def build_play_entities(records: DataFrame) -> DataFrame:
    """Build one item per user and track, with the latest `listen_time`."""
    plays = filter_record_type(records, PLAYS.record_type)
    latest_plays = plays.groupBy("user_id", "track_id").agg(
        F.max("listen_time").alias("listen_time")
    )
    return tag_record_type(latest_plays, PLAYS.record_type).withColumn(
        "uuid", stream_key()
    )
