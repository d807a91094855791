"""Identity resolution for visitors with multiple user ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.operators.graphs import connected_components
from cartwake.operators.skew import lookup
from cartwake.scratch import materialize


def visitor_groups(events: DataFrame) -> DataFrame:
    """Group user ids connected by shared sessions, using the minimum user id as the group id.

    Users are linked to their session's minimum user id rather than pairwise, so a session with
    n users produces n edges instead of n^2. Empty ids produce no edges.
    """
    session_users = materialize(events.select("session_id", "user_id").distinct())
    valid_pairs = session_users.filter(
        (F.col("session_id") != "") & (F.col("user_id") != "")
    )
    shared_sessions = (
        valid_pairs.groupBy("session_id")
        .agg(F.min("user_id").alias("target"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = lookup(valid_pairs, shared_sessions, ["session_id"]).select(
        F.col("user_id").alias("source"), "target"
    )
    members = materialize(connected_components(edges).toDF("user_id", "component"))
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    users = session_users.select("user_id").distinct()
    return users.join(lookup(members, groups, ["component"]), "user_id", "left").select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
