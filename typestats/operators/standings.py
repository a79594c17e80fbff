"""Ranks of all users against each other in every kind of test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typestats.operators.ranking import falling, running_before
from typestats.schema import METRIC, USER
from typestats.session import frozen

KIND = ["mode", "mode2", "language"]


def user_standings(history: DataFrame) -> DataFrame:
    """Each user's best speed in each kind of test, its rank among all users and the share of users it beats.

    Equal users share a rank and the next ranks are skipped.  Ranks come from the
    number of users at each distinct speed, so a kind that everybody takes is no
    burden on one task.  A null in a kind is a value of its own.
    """
    rated = history.where(F.col(METRIC).isNotNull())
    # one column stands for the kind: structs compare nulls as equal in joins
    bests = frozen(rated.groupBy(F.struct(*KIND).alias("kind"), USER).agg(F.max(METRIC).alias("best_wpm")))
    levels = bests.groupBy("kind", "best_wpm").agg(F.count(F.lit(1)).alias("n"))
    faster = running_before(levels, ["kind"], [F.col("best_wpm").desc()], falling("best_wpm"), F.col("n"), "faster")
    users = bests.groupBy("kind").agg(F.count(F.lit(1)).alias("users"))
    ranks = faster.join(users, "kind").withColumn("faster", F.coalesce("faster", F.lit(0)))
    slower = F.col("users") - F.col("faster") - F.col("n")
    return bests.join(ranks, ["kind", "best_wpm"]).select(
        *[F.col(f"kind.{c}").alias(c) for c in KIND], USER, "best_wpm",
        (F.col("faster") + 1).cast("bigint").alias("rank"), "users",
        F.try_divide(slower.cast("double"), (F.col("users") - 1).cast("double")).alias("faster_than"),
    )
