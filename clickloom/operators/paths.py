"""Path analysis of event sequences within sessions.

Events without a user, timestamp or type are dropped before sessionization. Events with the same timestamp are
ordered by type.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe
from clickloom.operators.sequences import with_previous_step
from clickloom.operators.sessions import (
    SESSION_KEY,
    SESSION_TIMEOUT,
    assign_sessions,
    continues,
    filter_identified_events,
)
from clickloom.scratch import materialize
from clickloom.settings import SPLIT_SORT_ABOVE

SEPARATOR = ">"


def _filter_valid_actions(events: DataFrame) -> DataFrame:
    return filter_identified_events(events).filter(F.col("event_type").isNotNull())


def _with_previous_event_type(actions: DataFrame, timeout: timedelta) -> DataFrame:
    """Add ``previous_type``, which is null at the start of a session."""
    previous_type = F.when(
        continues("previous_ts", "event_ts", timeout), F.col("previous_value")
    )
    return with_previous_step(actions, ["user_id"], "event_type").withColumn(
        "previous_type", previous_type
    )


def event_transitions(
    events: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Compute transition counts and probabilities between event types. Null marks a session's start or end."""
    pair_counts = (
        _with_previous_event_type(_filter_valid_actions(events), timeout)
        .groupBy("previous_type", "event_type")
        .agg(F.count("*").alias("moves"), F.sum(F.col("copies") - 1).alias("repeats"))
    )

    # Each transition adds a provisional session exit for the current type and subtracts the previous type's exit.
    # The net counts are the actual session exits.
    previous_type = F.col("previous_type")
    current_type = F.col("event_type")
    session_end = F.lit(None).cast("string")
    deltas = [
        (previous_type, current_type, F.col("moves")),
        (current_type, current_type, F.col("repeats")),
        (current_type, session_end, F.col("moves")),
        (
            previous_type,
            session_end,
            F.when(previous_type.isNotNull(), -F.col("moves")),
        ),
    ]
    rows = [
        F.struct(src.alias("from_type"), dst.alias("to_type"), n.alias("transitions"))
        for src, dst, n in deltas
    ]
    counts = (
        pair_counts.select(F.inline(F.array(*rows)))
        .groupBy("from_type", "to_type")
        .agg(F.sum("transitions").alias("transitions"))
        .filter(F.col("transitions") > 0)
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_type"))
    return counts.withColumn("probability", F.col("transitions") / total_outgoing)


def _build_session_paths(steps: DataFrame) -> DataFrame:
    sorted_steps = F.sort_array(F.collect_list(F.struct("event_ts", "event_type")))
    return steps.groupBy(*SESSION_KEY).agg(
        F.array_join(sorted_steps["event_type"], SEPARATOR).alias("path")
    )


def _count_paths(steps: DataFrame) -> DataFrame:
    return (
        _build_session_paths(steps)
        .groupBy("path")
        .agg(F.count("*").alias("sessions"), F.count_distinct("user_id").alias("users"))
    )


def _prune_long_sessions(
    long_sessions: DataFrame, steps: DataFrame, min_sessions: int, path: str
) -> DataFrame:
    """Keep the long sessions whose path could outrank the cutoff ``path``, which has ``min_sessions`` sessions.

    A candidate needs at least that many sessions with the same path length. With exactly that many, its path prefix
    must win the lexicographic tie-break.
    """
    length_counts = long_sessions.groupBy("length").agg(F.count("*").alias("alike"))
    candidates = join_null_safe(long_sessions, length_counts, ["length"]).filter(
        F.col("alike") >= min_sessions
    )
    position = F.row_number().over(
        Window.partitionBy(*SESSION_KEY).orderBy("event_ts", "event_type")
    )
    tied_steps = join_null_safe(
        steps, candidates.filter(F.col("alike") == min_sessions), SESSION_KEY, "semi"
    )
    prefixes = _build_session_paths(
        tied_steps.withColumn("place", position).filter(
            F.col("place") <= path.count(SEPARATOR) + 2
        )
    )
    return candidates.join(
        prefixes.filter(F.col("path") > path), list(SESSION_KEY), "anti"
    )


def top_session_paths(
    events: DataFrame, limit: int = 100, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Return the most common sequences of event types in a session, collapsing consecutive duplicates.

    A crawler's path can be too long to build in one task. Since identical paths have the same length, very long
    paths are measured first and only built if their length and prefix could place them in the top ``limit``.
    """
    actions = _filter_valid_actions(events)
    changes = _with_previous_event_type(actions, timeout).filter(
        ~F.col("event_type").eqNullSafe(F.col("previous_type"))
    )
    steps = assign_sessions(
        changes.select("user_id", "event_ts", "event_type"), actions, timeout
    )
    steps = materialize(steps, "path-steps")
    path_lengths = steps.groupBy(*SESSION_KEY).agg(
        F.sum(F.length("event_type") + len(SEPARATOR)).alias("length")
    )
    # A path's character length bounds its step count, so short paths stay within the per-task sort limit.
    is_long = F.col("length") > SPLIT_SORT_ABOVE.of(events.sparkSession)
    long_sessions = materialize(path_lengths.filter(is_long), "long-paths")

    ordering = [F.desc("sessions"), "path"]
    top_paths = (
        _count_paths(join_null_safe(steps, long_sessions, SESSION_KEY, "anti"))
        .orderBy(*ordering)
        .limit(limit)
    )
    if not long_sessions.isEmpty():
        top_paths = materialize(top_paths, "leading-paths")
        top_rows = top_paths.orderBy(*ordering).collect()
        if len(top_rows) == limit:
            long_sessions = _prune_long_sessions(
                long_sessions, steps, top_rows[-1].sessions, top_rows[-1].path
            )
        candidate_steps = join_null_safe(steps, long_sessions, SESSION_KEY, "semi")
        top_paths = (
            top_paths.union(_count_paths(candidate_steps))
            .orderBy(*ordering)
            .limit(limit)
        )

    share = F.col("sessions") / path_lengths.agg(F.count("*")).scalar()
    rank = F.row_number().over(Window.orderBy(*ordering))
    return top_paths.select(
        rank.alias("path_rank"),
        "path",
        "sessions",
        "users",
        share.alias("session_share"),
    )
