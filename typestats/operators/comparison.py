"""Comparing speeds although tests differ: between users, and between a user's tagged and untagged tests.

A kind of test is a combination of mode, mode2 and language; a null there is a
value of its own.  Both jobs first reduce the history to sums per user and kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typestats.functions.stats import exact_mean, split_exactly, whole_sum
from typestats.operators.standings import KIND
from typestats.schema import METRIC, USER
from typestats.session import frozen

TOLERANCE = 1e-9


def tag_effect(history: DataFrame) -> DataFrame:
    """Per user and tag, the speed of tests with the tag against the user's tests of the same kinds without it.

    Every tagged test whose kind the user has also taken without the tag is matched
    with the mean speed of those tests.  What lies outside a tag is the total less
    the tag's share, so no test is paired with another.
    """
    exact, rest = split_exactly(F.col(METRIC))
    tags = F.array_sort(F.array_distinct(F.filter(F.split("tags", "#"), lambda tag: tag != "")))
    rated = history.where(F.col(METRIC).isNotNull()).select(USER, F.struct(*KIND).alias("kind"), tags.alias("tags"), exact.alias("exact"), rest.alias("rest"))
    sums = [F.sum("exact").alias("exact"), F.sum("rest").alias("rest")]
    alike = frozen(rated.groupBy(USER, "kind", "tags").agg(F.count(F.lit(1)).alias("n"), *sums))
    tagged = alike.withColumn("tag", F.explode("tags")).groupBy(USER, "kind", "tag").agg(F.sum("n").alias("n"), *sums)
    totals = alike.groupBy(USER, "kind").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "exact", "rest")])
    others = F.col("all_n") - F.col("n")
    usual = F.try_divide(whole_sum(F.col("all_exact") - F.col("exact"), F.col("all_rest") - F.col("rest")), others.cast("double"))
    matched = F.when(others > 0, F.col("n"))
    return tagged.join(totals, [USER, "kind"]).groupBy(USER, "tag").agg(
        F.sum("n").alias("tests"),
        F.coalesce(F.sum(matched), F.lit(0)).alias("matched_tests"),
        F.try_divide(F.sum(F.when(others > 0, whole_sum(F.col("exact"), F.col("rest")))), F.sum(matched).cast("double")).alias("tagged_wpm"),
        F.try_divide(F.sum(matched * usual), F.sum(matched).cast("double")).alias("untagged_wpm"),
    )


def linked_users(cells: DataFrame) -> DataFrame:
    """(user_id, group_id) of users who share a kind, directly or through others; the group is its smallest user_id.

    Users take the smallest group found in any of their kinds, and then that
    user's own group, so that long chains close in a few passes.
    """
    groups, before = cells.select(USER, F.col(USER).alias("group_id")).distinct(), None
    while True:
        least = cells.join(groups, USER).groupBy("kind").agg(F.min("group_id").alias("least"))
        near = frozen(cells.join(least, "kind").groupBy(USER).agg(F.min("least").alias("near")))
        further = near.select(F.col(USER).alias("near"), F.col("near").alias("group_id"))
        groups = frozen(near.join(further, "near").select(USER, "group_id"))
        now = groups.agg(F.sum(F.col("group_id").cast("decimal(38,0)"))).first()[0]
        if now == before:  # groups only ever get smaller numbers
            return groups
        before = now


def kind_levels(cells: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(kind, level): how fast each kind is typed, once differences between its users are taken out.

    Speeds are split into a part of the user and a part of the kind with the least
    sum of squared errors.  The users' parts follow from the kinds', and those are
    found by conjugate gradients: every step is one pass over the sums per user and
    kind, and only two numbers reach the driver.  It ends when no kind is further off
    than `tolerance` times the first error.
    """
    per_user = Window.partitionBy(USER)

    def apart(value: str) -> Column:
        """`value` less its mean over all tests of the user, summed over the tests of a cell."""
        usual = F.sum(F.col("n") * F.col(value)).over(per_user) / F.sum("n").over(per_user)
        return F.col("n") * (F.col(value) - usual)

    error = F.col("error") / F.col("n")
    kinds = cells.withColumn("apart", apart("mean")).groupBy("kind").agg(F.sum("n").alias("n"), F.sum("apart").alias("error"))
    kinds = frozen(kinds.select("kind", "n", "error", F.lit(0.0).alias("level"), error.alias("towards")))
    sizes = [F.sum(F.col("error") * error), F.max(F.abs(error))]
    square, worst = kinds.agg(*sizes).first()
    goal = tolerance * (worst or 0.0)
    while worst and worst > goal:
        moved = cells.join(kinds.select("kind", "towards"), "kind").withColumn("apart", apart("towards"))
        kinds = frozen(kinds.join(moved.groupBy("kind").agg(F.sum("apart").alias("moved")), "kind"))
        bend = kinds.agg(F.sum(F.col("towards") * F.col("moved"))).first()[0]
        if not bend > 0:
            break
        step = F.lit(square / bend)
        kinds = kinds.select("kind", "n", (F.col("error") - step * F.col("moved")).alias("error"), (F.col("level") + step * F.col("towards")).alias("level"), "towards")
        last, (square, worst) = square, kinds.agg(*sizes).first()
        kinds = kinds.withColumn("towards", error + F.lit(square / last) * F.col("towards"))
    return kinds.select("kind", "level")


def comparable_speed(history: DataFrame) -> DataFrame:
    """Each user's mean speed, and what it would be had they taken the mixture of tests of all users they compare with.

    Users compare if they share kinds of tests, directly or through others.
    """
    rated = history.where(F.col(METRIC).isNotNull())
    cells = frozen(rated.groupBy(USER, F.struct(*KIND).alias("kind")).agg(F.count(F.lit(1)).alias("n"), exact_mean(F.col(METRIC)).alias("mean")))
    levelled = cells.join(kind_levels(cells), "kind")
    users = levelled.groupBy(USER).agg(F.sum("n").alias("tests"), F.sum(F.col("n") * F.col("mean")).alias("speed"), F.sum(F.col("n") * F.col("level")).alias("ease"))
    users = frozen(users.join(linked_users(cells), USER))
    usual = users.groupBy("group_id").agg((F.sum("ease") / F.sum("tests")).alias("usual"))
    mean = F.col("speed") / F.col("tests")
    return users.join(usual, "group_id").select(
        USER, "group_id", "tests", mean.alias("mean_wpm"), (mean - F.col("ease") / F.col("tests") + F.col("usual")).alias("comparable_wpm")
    )
