"""Identity resolution: link events and accounts by tracker session id. Null or empty ids never match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe
from clickloom.operators.graphs import connected_components
from clickloom.scratch import materialize


def _has_session() -> Column:
    return F.coalesce(F.col("session_id") != "", F.lit(False))


def _session_accounts(events: DataFrame) -> DataFrame:
    """Return each tracker session's minimum user id and whether multiple accounts share the session."""
    return (
        events.filter(_has_session() & F.col("user_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("account"),
            (F.min("user_id") != F.max("user_id")).alias("shared"),
        )
    )


def backfill_anonymous(events: DataFrame) -> DataFrame:
    """Add ``resolved_user_id``: the event's user id, falling back to its tracker session's account if unique.

    Only anonymous events with a session id are joined; all others pass through without a shuffle.
    """
    is_resolvable = F.col("user_id").isNull() & _has_session()
    session_owners = _session_accounts(events).filter(~F.col("shared"))
    session_owners = session_owners.select(
        "session_id", F.col("account").alias("resolved_user_id")
    )
    resolved = join_null_safe(
        events.filter(is_resolvable), session_owners, ["session_id"], "left"
    )
    return (
        events.filter(~is_resolvable)
        .withColumn("resolved_user_id", F.col("user_id"))
        .unionByName(resolved)
    )


def stitch_identities(events: DataFrame) -> DataFrame:
    """Group accounts that share tracker sessions, directly or transitively.

    Returns each account with ``identity_id``, the minimum user id in its connected component, and the component
    size. Accounts are linked to their session's minimum user id rather than pairwise, so the edge count grows
    linearly with the number of accounts in a session.
    """
    logged_in = events.filter(F.col("user_id").isNotNull())
    shared_sessions = materialize(
        _session_accounts(events).filter("shared").drop("shared"), "shared-sessions"
    )
    edges = logged_in.join(shared_sessions, "session_id").select(
        F.col("user_id").alias("src"), F.col("account").alias("dst")
    )
    components = connected_components(edges).toDF("user_id", "identity_id")
    component_sizes = components.groupBy("identity_id").agg(
        F.count("*").alias("identity_users")
    )
    return (
        logged_in.select("user_id")
        .distinct()
        .join(
            join_null_safe(components, component_sizes, ["identity_id"]),
            "user_id",
            "left",
        )
        .withColumn("identity_id", F.coalesce("identity_id", "user_id"))
        .fillna({"identity_users": 1})
    )
