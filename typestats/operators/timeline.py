"""Histories as stretches of time: practice sessions, figures as they moved, and times that nothing covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typestats.functions.stats import exact_mean, split_exactly, whole_sum
from typestats.operators.ranking import falling, index_within, newest_first, oldest_first, rising, running_before
from typestats.operators.summary import RECENT
from typestats.schema import KEY, METRIC, RESTARTS, TIME, USER

BREAK_MS = 30 * 60 * 1000


def practice_sessions(history: DataFrame, break_ms: int = BREAK_MS) -> DataFrame:
    """Each user's tests grouped into sessions, which end where no test follows for more than ``break_ms``.

    ``session`` counts from 0 at the newest.  A test's session is the number of
    session starts among the user's newer tests, so no task needs a whole history.
    Tests without a time belong to no session.
    """
    timed = history.where(F.col(TIME).isNotNull())
    known = running_before(timed, [USER], oldest_first(), rising(TIME), F.col(TIME), "_previous", F.max)
    starts = known.withColumn("_starts", (F.col("_previous").isNull() | (F.col(TIME) - F.col("_previous") > break_ms)).cast("bigint"))
    numbered = running_before(starts.drop("_previous"), [USER], newest_first(), falling(TIME), F.col("_starts"), "session")
    return numbered.groupBy(USER, F.coalesce("session", F.lit(0)).cast("bigint").alias("session")).agg(
        F.min(TIME).alias("start_time"),
        F.max(TIME).alias("end_time"),
        F.count(F.lit(1)).alias("tests"),
        exact_mean(F.col(METRIC)).alias("mean_wpm"),
        F.max(METRIC).alias("best_wpm"),
        (F.coalesce(F.sum(RESTARTS), F.lit(0)) / F.count(F.lit(1))).cast("double").alias("restart_rate"),
    )


def report_over_time(history: DataFrame, window: int = RECENT) -> DataFrame:
    """For every test, the recent summary of its user as it stood just after it.

    Each history is cut into stretches of ``window`` tests.  The tests that a row
    looks back on are the first ones of its own stretch and the last ones of the
    stretch before, so both are folded once, test by test, and every row puts two
    results together.  A task needs two stretches at a time, however long the history.
    """
    numbered = index_within(history.select(KEY, USER, TIME, METRIC, RESTARTS), [USER], oldest_first(), rising(TIME), "place")
    stretch = F.floor(F.col("place") / window)
    met = numbered.withColumn("part", F.explode(F.array(stretch, stretch + 1))).withColumn("own", F.col("part") == stretch)
    inward = F.when(F.col("own"), F.col("place")).otherwise(-F.col("place"))
    folded = Window.partitionBy(USER, "part", "own").orderBy(inward).rowsBetween(Window.unboundedPreceding, 0)
    speed, place = F.col(METRIC), F.col("place")
    exact, rest = split_exactly(speed)
    sums = {
        "speed": whole_sum(F.sum(F.when(speed.isNotNull(), exact)).over(folded), F.sum(rest).over(folded)),
        "rated": F.count(speed).over(folded),
        "restarts": F.sum(F.coalesce(RESTARTS, F.lit(0))).over(folded),
    }
    # on equal speed the older test wins, for best and for worst alike
    ends = {
        "best": F.max(F.when(speed.isNotNull(), F.struct(speed.alias("v"), (-place).alias("i")))).over(folded),
        "worst": F.min(F.when(speed.isNotNull(), F.struct(speed.alias("v"), place.alias("i")))).over(folded),
    }
    figures = F.struct(*[c.alias(name) for name, c in (sums | ends).items()])
    back = F.lag("figures", window - 1).over(Window.partitionBy(USER, "part").orderBy("place"))
    # the last test of a stretch looks back on this stretch alone
    rows = (
        met.repartition(USER, "part")
        .withColumn("figures", figures)
        .withColumn("back", F.when(place % window != window - 1, back))
        .where("own")
    )
    speeds, rated, restarts = (F.col(f"figures.{c}") for c in sums)
    speeds = F.coalesce(speeds, F.lit(0.0)) + F.coalesce("back.speed", F.lit(0.0))
    rated, restarts = rated + F.coalesce("back.rated", F.lit(0)), restarts + F.coalesce("back.restarts", F.lit(0))
    best, worst = F.greatest("figures.best", "back.best"), F.least("figures.worst", "back.worst")
    return rows.select(
        KEY, USER, TIME,
        (place + 1).alias("total_rows"),
        F.try_divide(speeds, rated.cast("double")).alias("mean_wpm"),
        best["v"].alias("best_wpm"),
        (place + best["i"]).alias("best_index"),
        worst["v"].alias("worst_wpm"),
        (place - worst["i"]).alias("worst_index"),
        (restarts / F.least(place + 1, F.lit(window))).cast("double").alias("restart_rate"),
    )


def uncovered_time(spans: DataFrame) -> DataFrame:
    """The gaps that each user's spans (user_id, start, end; both ends included) leave between them.

    A gap opens before every span that starts after all earlier ones have ended.
    """
    whole = spans.where(F.col("start").isNotNull())
    ended = running_before(whole, [USER], [F.col("start").asc(), F.col("end").asc()], rising("start"), F.col("end"), "gap_start", F.max)
    return ended.where(F.col("start") > F.col("gap_start")).select(USER, "gap_start", F.col("start").alias("gap_end"))
