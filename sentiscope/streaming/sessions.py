"""Per-author activity sessions as a custom stateful stream operator.

Spark's session windows cannot publish open sessions (update mode), so this
operator keeps, per author, the sessions that can still change: a session is
an interval [start, last] with its post count and score sum. New posts and
kept sessions are merged when they are closer than the gap; sessions whose
end (last + gap) has fallen behind the watermark are final and leave the
state. Every call emits the sessions of the authors it has new posts of, so
the latest version of each session is always published; when a merge retires
a session's start, a tombstone (posts = 0) is emitted for that start, so the
final sessions are simply the latest version of every (author, session_start)
with posts > 0.

A call costs milliseconds, far more than the few posts of most authors. So the
authors are dealt over a fixed number of groups, each with one state and one
call per micro-batch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Groups that authors are dealt over. A stream keeps this number for its whole life, in its checkpoint.
AUTHOR_GROUPS = 1024

SESSION_OUT = T.StructType([
    T.StructField("author_id", T.LongType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("posts", T.LongType()),
    T.StructField("score_sum", T.DoubleType())])
SESSION_STATE = T.StructType([
    T.StructField("authors", T.ArrayType(T.LongType())),
    T.StructField("starts", T.ArrayType(T.LongType())), T.StructField("lasts", T.ArrayType(T.LongType())),
    T.StructField("posts", T.ArrayType(T.LongType())), T.StructField("sums", T.ArrayType(T.DoubleType()))])


def merge_sessions(intervals: list[tuple[int, int, int, float]], gap_us: int) -> list[tuple[int, int, int, float]]:
    """Merge (start, last, posts, score_sum) intervals closer than the gap; times in microseconds."""
    merged: list[list] = []
    for start, last, n, s in sorted(intervals):
        if merged and start - merged[-1][1] < gap_us:
            cur = merged[-1]
            cur[1] = max(cur[1], last)
            cur[2] += n
            cur[3] += s
        else:
            merged.append([start, last, n, s])
    return [tuple(m) for m in merged]


def _sessionizer(gap_us: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sessions: dict[int, list[tuple[int, int, int, float]]] = defaultdict(list)
        if state.exists:
            for author, *session in zip(*state.get):
                sessions[author].append(tuple(session))
        old_starts: dict[int, set[int]] = {}  # of the authors with new posts
        if not state.hasTimedOut:
            for pdf in batches:
                fresh = defaultdict(list)
                for author, t, score in zip(pdf["author_id"].tolist(), pdf["created_us"].tolist(), pdf["score"].tolist()):
                    fresh[author].append((t, t, 1, score))
                for author, posts in fresh.items():
                    old_starts.setdefault(author, {x[0] for x in sessions[author]})
                    sessions[author] = merge_sessions(sessions[author] + posts, gap_us)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        open_ = [(author, *x) for author, kept in sessions.items() for x in kept if x[1] + gap_us > watermark_us]
        if open_:
            state.update(tuple(list(column) for column in zip(*open_)))
            state.setTimeoutTimestamp(-(-(max(x[2] for x in open_) + gap_us) // 1000))
        else:
            state.remove()
        touched = [(author, *x) for author in old_starts for x in sessions[author]]
        touched += [(author, start, start - gap_us, 0, 0.0) for author, starts in old_starts.items()
                    for start in sorted(starts - {x[0] for x in sessions[author]})]
        if touched:
            authors, starts, lasts, posts, sums = zip(*touched)
            yield pd.DataFrame({
                "author_id": authors if key[0] >= 0 else None,
                "session_start": pd.to_datetime(starts, unit="us", utc=True),
                "session_end": pd.to_datetime([x + gap_us for x in lasts], unit="us", utc=True),
                "posts": posts,
                "score_sum": sums})
    return update


def author_sessions(posts: DataFrame, gap_minutes: int = 30, lateness_minutes: int = 60) -> DataFrame:
    """Stream of session versions per author from a stream of scored posts.

    Posts that arrived more than the lateness after they were posted are left
    out; the watermark trails the latest posting time by the lateness, which
    bounds how long a session stays in state.
    """
    on_time = posts.where(F.col("received_at") <= F.col("created_at") + F.expr(f"INTERVAL {lateness_minutes} MINUTES"))
    author = F.col("author_id")
    # Posts without an author have a group of their own: beside a null, pandas would hold other ids as floats.
    group = F.when(author.isNull(), -1).otherwise(F.pmod(F.xxhash64(author), F.lit(AUTHOR_GROUPS)))
    rows = (on_time.withWatermark("created_at", f"{lateness_minutes} minutes")
            .select(group.alias("author_group"), F.coalesce(author, F.lit(0)).alias("author_id"), "created_at",
                    F.unix_micros("created_at").alias("created_us"), "score"))
    return rows.groupBy("author_group").applyInPandasWithState(
        _sessionizer(gap_minutes * 60_000_000), SESSION_OUT, SESSION_STATE, "update",
        GroupStateTimeout.EventTimeTimeout)
