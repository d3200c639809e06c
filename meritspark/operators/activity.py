"""Activity-log analytics: idle-timeout sessions, usage, lateness and active users.

A task finds all sessions of a user in one sorted pass. Busy users are the exception: one shared
kiosk account can own a large share of all events. Theirs are cut into (user, time bucket)
pieces. Sessions are first found inside each piece. Their ends can continue in a neighbouring
bucket, so they are then merged per user in a second window, which has a few rows per user and
hour however many events there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ..policy import SESSION_IDLE_SECONDS
from ..session import stage

MICROS = 1_000_000
#: Users with more than this share of all events are busy.
BUSY_SHARE = 0.001
#: A task sorts about this many events in memory.
EVENTS_PER_TASK = 1_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def distinct_user_events(activity: DataFrame) -> DataFrame:
    """Events with a user, as (user_id, event_id, ts_us)."""
    return (activity.where(F.col("user_id").isNotNull())
            .select("user_id", "event_id", F.unix_micros("event_ts").alias("ts_us")))


def busy_users(events: DataFrame) -> list[str]:
    """Every user with more than `BUSY_SHARE` of the events, and perhaps some with fewer: at most
    1 / `BUSY_SHARE` in all. One pass that shuffles no events."""
    return events.stat.freqItems(["user_id"], BUSY_SHARE).first()[0] or []


def parts_for(events: DataFrame) -> int:
    """How many tasks should share the events, so that longer logs take more tasks, not larger ones."""
    return -(-events.count() // EVENTS_PER_TASK)


def deal_out(events: DataFrame, piece: list[str], parts: int) -> DataFrame:
    """The events with each piece in one task, in `parts` tasks where Spark's own number is smaller."""
    usual = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return events.repartition(parts, *piece) if parts > usual else events.repartition(*piece)


def time_bucket(seconds: int) -> Column:
    return F.floor(F.col("ts_us") / F.lit(seconds * MICROS)).cast("long")


def _in_order(piece: list[str]) -> WindowSpec:
    return Window.partitionBy(*piece).orderBy("ts_us", "event_id")


def event_runs(events: DataFrame, piece: list[str], begins: Column) -> DataFrame:
    """The first event of each run, with the run's `last_us` and its number of `events`.

    A run begins where `begins` holds, which may compare an event with `_prev`, the one before it in
    its piece. Copies of an event count once. Every window has the same order, so a task sorts its
    events once and keeps no table of groups in memory."""
    in_order = _in_order(piece)
    here = F.struct("ts_us", F.col("_nth").alias("nth"))
    copy = F.col("_prev").isNotNull() & (F.col("_prev.event_id") == F.col("event_id"))
    edges = (events.withColumn("_prev", F.lag(F.struct(*[c for c in events.columns if c not in piece])).over(in_order))
             .withColumn("_nth", F.dense_rank().over(in_order))
             .withColumn("_begins", ~copy & begins)
             .withColumn("_ends", F.lead("_begins", 1, True).over(in_order))
             .where(F.col("_begins") | F.col("_ends")))
    return (edges.withColumn("_last", F.when(F.col("_ends"), here).otherwise(F.lead(here).over(in_order)))
            .where(F.col("_begins"))
            .select(*events.columns, "_prev", F.col("_last.ts_us").alias("last_us"),
                    (F.col("_last.nth") - F.col("_nth") + 1).cast("long").alias("events")))


def _opens(idle_seconds: int) -> Column:
    """Whether an event opens a session, given `_prev`."""
    before = F.col("_prev.ts_us")
    return before.isNull() | (F.col("ts_us") - before > idle_seconds * MICROS)


def sessions_from_events(events: DataFrame, idle_seconds: int = SESSION_IDLE_SECONDS,
                         bucket_seconds: int = 3600) -> DataFrame:
    """Sessions (user_id, start_us, last_us, events) from (user_id, event_id, ts_us) rows.

    A gap of more than `idle_seconds` starts a new session. Repeated deliveries of an
    event_id (identical rows) count once.
    """
    parts = parts_for(events)

    def found(rows: DataFrame, piece: list[str]) -> DataFrame:
        return event_runs(deal_out(rows, piece, parts), piece, _opens(idle_seconds)).select(
            "user_id", F.col("ts_us").alias("start_us"), "last_us", "events")

    busy = F.col("user_id").isin(busy_users(events))
    pieces = found(events.where(busy).withColumn("_bucket", time_bucket(bucket_seconds)), ["user_id", "_bucket"])
    return found(events.where(~busy), ["user_id"]).unionByName(merge_sessions(pieces, idle_seconds))


def merge_sessions(pieces: DataFrame, idle_seconds: int = SESSION_IDLE_SECONDS) -> DataFrame:
    """Join a user's pieces of sessions (user_id, start_us, last_us, events) that overlap or lie
    at most `idle_seconds` apart. The pieces must not share events."""
    in_order = Window.partitionBy("user_id").orderBy("start_us", "last_us")
    reached = F.max("last_us").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = reached.isNull() | (F.col("start_us") - reached > idle_seconds * MICROS)
    chained = pieces.withColumn("_new", starts.cast("int")).withColumn(
        "_chain", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return (chained.groupBy("user_id", "_chain")
            .agg(F.min("start_us").alias("start_us"), F.max("last_us").alias("last_us"),
                 F.sum("events").alias("events"))
            .drop("_chain"))


def session_table(sessions_us: DataFrame, idle_seconds: int = SESSION_IDLE_SECONDS) -> DataFrame:
    """(user_id, session_start, session_expiry, events) with expiry = last event + idle time."""
    return sessions_us.select(
        "user_id",
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros(F.col("last_us") + idle_seconds * MICROS).alias("session_expiry"),
        F.col("events").cast("long").alias("events"))


def activity_sessions(activity: DataFrame, idle_seconds: int = SESSION_IDLE_SECONDS) -> DataFrame:
    return session_table(sessions_from_events(distinct_user_events(activity), idle_seconds), idle_seconds)


def session_summary_by_role(sessions: DataFrame, accounts: DataFrame,
                            idle_seconds: int = SESSION_IDLE_SECONDS) -> DataFrame:
    """Per account role (null for unknown users): users, sessions, events, mean length in seconds.

    Sessions are summed up per user first, so that only one row per user meets the accounts."""
    roles = accounts.select("user_id", "role")
    length = F.unix_micros("session_expiry") - F.unix_micros("session_start") - idle_seconds * MICROS
    users = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events"), F.sum(length).alias("length_us"))
    return (users.join(roles, "user_id", "left")
            .groupBy("role")
            .agg(F.count_distinct("user_id").alias("users"),
                 F.sum("sessions").alias("sessions"),
                 F.sum("events").alias("events"),
                 (F.sum("length_us") / F.sum("sessions") / MICROS).alias("avg_session_seconds")))


def session_routes(activity: DataFrame, accounts: DataFrame,
                   idle_seconds: int = SESSION_IDLE_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """The steps of each session: unbroken runs of events on one route, counted from 1."""
    events = (activity.where(F.col("user_id").isNotNull())
              .select("user_id", "event_id", "route", F.unix_micros("event_ts").alias("ts_us")))
    busy = F.col("user_id").isin(busy_users(events))
    parts = parts_for(events)

    def with_role(steps: DataFrame) -> DataFrame:
        return steps.join(accounts.select("user_id", "role"), "user_id", "left").select(
            "user_id", F.timestamp_micros("start_us").alias("session_start"), "step", "role", "route",
            F.timestamp_micros("ts_us").alias("entered_at"), "events")

    # The roles join each part by itself: the first is dealt out by user already.
    return with_role(_steps(deal_out(events.where(~busy), ["user_id"], parts), idle_seconds)).unionByName(
        with_role(_steps_in_pieces(events.where(busy), idle_seconds, bucket_seconds, parts)))


def _steps(events: DataFrame, idle_seconds: int) -> DataFrame:
    """Steps (user_id, start_us, step, route, ts_us, events), all of a user's in one task."""
    in_order = _in_order(["user_id"])
    opens = _opens(idle_seconds)
    moves = opens | ~F.col("route").eqNullSafe(F.col("_prev.route"))
    opened = F.struct("ts_us", F.col("_step").alias("step"))
    return (event_runs(events, ["user_id"], moves)
            .withColumn("_step", F.row_number().over(in_order))
            .withColumn("_session", F.last(F.when(opens, opened), ignorenulls=True).over(
                in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .select("user_id", F.col("_session.ts_us").alias("start_us"),
                    (F.col("_step") - F.col("_session.step") + 1).cast("long").alias("step"), "route", "ts_us", "events"))


def _steps_in_pieces(events: DataFrame, idle_seconds: int, bucket_seconds: int, parts: int) -> DataFrame:
    """The same for busy users, whose sessions can hold a large share of all events.

    Steps are counted within (user, time bucket) pieces. A second window over one row per piece
    tells how many steps came before each piece and which session was open when it began.
    """
    piece = ["user_id", "_bucket"]
    events = (deal_out(events.withColumn("_bucket", time_bucket(bucket_seconds)), piece, parts)
              .dropDuplicates([*piece, "event_id"]))
    in_piece = Window.partitionBy(*piece).orderBy("ts_us", "event_id")
    so_far = in_piece.rowsBetween(Window.unboundedPreceding, 0)
    pieces = Window.partitionBy("user_id").orderBy("_bucket")
    earlier = pieces.rowsBetween(Window.unboundedPreceding, -1)

    event = F.struct("ts_us", "event_id", "route")
    ends = (events.groupBy(*piece).agg(F.max(event).alias("_end"))
            .select(*piece, F.lag("_end").over(pieces).alias("_before")))
    opens = F.col("_prev").isNull() | (F.col("ts_us") - F.col("_prev.ts_us") > idle_seconds * MICROS)
    moves = opens | ~F.col("route").eqNullSafe(F.col("_prev.route"))
    session = F.struct(F.col("_step").alias("step"), F.col("ts_us").alias("start_us"))
    runs = (events.join(ends, piece)
            .withColumn("_prev", F.coalesce(F.lag(event).over(in_piece), F.col("_before")))
            .withColumn("_moves", moves.cast("int"))
            .withColumn("_step", F.sum("_moves").over(so_far))
            .withColumn("_session", F.last(F.when(opens, session), ignorenulls=True).over(so_far))
            .groupBy(*piece, "_step", "_session")
            .agg(F.first("route").alias("route"), F.min("ts_us").alias("ts_us"), F.count(F.lit(1)).alias("events")))

    def moved(session: Column) -> Column:
        return F.when(session.isNotNull(), F.struct(
            (session["step"] + F.col("_offset")).alias("step"), session["start_us"].alias("start_us")))

    offsets = (runs.groupBy(*piece).agg(F.max("_step").alias("_steps"), F.max("_session").alias("_latest"))
               .withColumn("_offset", F.coalesce(F.sum("_steps").over(earlier), F.lit(0)))
               .withColumn("_latest", moved(F.col("_latest")))
               .select(*piece, "_offset", F.last("_latest", ignorenulls=True).over(earlier).alias("_open")))
    return (runs.join(offsets, piece)
            .withColumn("_session", F.coalesce(moved(F.col("_session")), F.col("_open")))
            .groupBy("user_id", F.col("_session.start_us").alias("start_us"),
                     (F.col("_step") + F.col("_offset") - F.col("_session.step") + 1).alias("step"))
            .agg(F.first("route").alias("route"), F.min("ts_us").alias("ts_us"), F.sum("events").alias("events")))


def scorecard_reach(rewarded: DataFrame, activity: DataFrame) -> DataFrame:
    """Per earned badge, how many of the `rewarded` accounts (user_id, badge_earned) opened
    their scorecard and how often. Repeated deliveries of an event count once."""
    views = (activity.where(F.col("event_type") == "scorecard_view").groupBy("user_id")
             .agg(F.count_distinct("event_id").alias("_views")))
    return (rewarded.join(views, "user_id", "left").groupBy("badge_earned")
            .agg(F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("_views") > 0).alias("viewers"),
                 F.coalesce(F.sum("_views"), F.lit(0)).cast("long").alias("views")))


def route_daily_usage(activity: DataFrame) -> DataFrame:
    """Distinct events and distinct known users per UTC day, route and event type.

    Copies of an event share its user, so both are counted in one sorted pass over each user's
    events of a day, route and type, without a table of all events in memory."""
    use = ["day", "route", "event_type"]
    own = Window.partitionBy(*use, "user_id").orderBy("event_id")
    return (activity.select(utc_date(F.col("event_ts")).alias("day"), "route", "event_type", "user_id", "event_id")
            .withColumn("_before", F.lag("event_id").over(own)).withColumn("_nth", F.row_number().over(own))
            .groupBy(*use)
            .agg(F.count_if(~F.col("event_id").eqNullSafe(F.col("_before"))).alias("events"),
                 F.count_if(F.col("user_id").isNotNull() & (F.col("_nth") == 1)).alias("users")))


def late_arrivals(activity: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC day: distinct events, events more than `late_seconds` late, worst delay (s)."""
    delay = F.unix_micros("received_ts") - F.unix_micros("event_ts")
    return (activity.groupBy(utc_date(F.col("event_ts")).alias("day"))
            .agg(F.count_distinct("event_id").alias("events"),
                 F.count_distinct(F.when(delay > late_seconds * MICROS, F.col("event_id"))).alias("late_events"),
                 (F.max(delay) / MICROS).alias("max_delay_seconds")))


def approx_daily_active_users(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct known users per UTC day (relative std. error `rsd`)."""
    return (activity.where(F.col("user_id").isNotNull())
            .groupBy(utc_date(F.col("event_ts")).alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("active_users")))


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per UTC day the `sessions` open at any time, the most that are open at one moment, and the
    day's first moment with that number.

    A session is open from its start to its expiry, both included. Starts and ends are counted by
    minute first. Only these sums, one row per minute, run through a single window; the moments
    within each minute then start from what is open at its beginning."""
    day_us, minute_us = 86_400 * MICROS, 60 * MICROS
    start, end = F.unix_micros("session_start"), F.unix_micros("session_expiry")

    def moment(at: Column, change: int, touched: int) -> Column:
        return F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(touched).alias("sessions"))

    # A session counts at the midnight of each day it touches, when it may be open from the day before.
    midnights = F.transform(F.sequence(F.floor(start / day_us), F.floor(end / day_us)), lambda day: moment(day * day_us, 0, 1))
    moments = stage(sessions.select(F.inline(F.concat(F.array(moment(start, 1, 0), moment(end + 1, -1, 0)), midnights)))
                    .groupBy("at").agg(F.sum("change").alias("change"), F.sum("sessions").alias("sessions"))
                    .withColumn("minute", F.floor(F.col("at") / minute_us)), "session-moments")
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    open_before = moments.groupBy("minute").agg(F.sum("change").alias("change")).select(
        "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (moments.join(open_before, "minute")
            .select("at", "sessions", (F.col("before") + F.sum("change").over(within)).alias("open"))
            .groupBy(F.floor(F.col("at") / day_us).alias("day"))
            .agg(F.sum("sessions").alias("sessions"), F.max(F.struct("open", (-F.col("at")).alias("back"))).alias("peak"))
            .where(F.col("sessions") > 0)
            .select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"), "sessions",
                    F.col("peak.open").alias("peak_sessions"), F.timestamp_micros(-F.col("peak.back")).alias("peak_at")))
