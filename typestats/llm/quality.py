"""Quality rules: a table of thresholds compiled into one projection.

Every rule compares one ratio of a text with a lower or an upper bound.  The
ratios come from a few counts, each a built-in expression over the text, so the
whole filter is a single scan of the documents without a shuffle.

Defined results: a null text has no words, fails the length rule and is not
kept.  A ratio of a text without words is 0.  Rows are judged one by one, so
repeated rows get equal verdicts and an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typestats.llm.tables import WORD_BREAKS, documents

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the and of to in is that for with was "
    "le la les de des et que une est pour "
    "der die das und ist ein eine zu nicht mit "
    "el los las del que un por con para en"
).split()
STOP_FORMS = sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})


@dataclass(frozen=True)
class Rule:
    """A text passes when `low <= ratio <= high`; a bound of None is open."""

    ratio: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("n_words", low=50),
    Rule("mean_word_chars", low=2, high=25),
    Rule("symbols_per_word", high=0.5),
    Rule("stop_word_share", low=0.01),
    Rule("dup_line_share", high=0.5),
)


def _trigram_repeats(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are compared by 64-bit hashes, sorted with their positions, which puts
    equal ones side by side; a text whose hashes are all distinct needs no sort.
    Of the sorted positions of repeated windows, each covers three words less
    what the next one covers again.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )

    def repeated(texts: Column) -> Column:
        placed = F.sort_array(F.transform(texts, lambda t, i: F.struct(t.alias("t"), i.alias("i"))))
        return F.aggregate(F.array(placed), F.lit(0), lambda _, p: _covered(p))

    def _covered(p: Column) -> Column:
        same = F.filter(
            F.transform(
                p,
                lambda x, k: F.when((x["t"] == F.get(p, k - 1)["t"]) | (x["t"] == F.get(p, k + 1)["t"]), x["i"]),
            ),
            lambda i: i.isNotNull(),
        )
        return F.aggregate(
            F.sort_array(same),
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"],
        )

    once = F.aggregate(
        F.array(windows),
        F.lit(0),
        lambda _, t: F.when(F.size(F.array_distinct(t)) == F.size(t), F.lit(0)).otherwise(repeated(t)),
    )
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(once)


def text_counts(docs: DataFrame) -> DataFrame:
    """One row per document with the counts that the rules' ratios are made of, and the row itself as `source_row`."""
    body = F.coalesce(F.col("body"), F.lit(""))
    words = F.filter(F.split(F.translate(body, WORD_BREAKS, " " * len(WORD_BREAKS)), " "), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda x: F.translate(x, WORD_BREAKS, "") != "")
    return (
        docs.select(F.struct("*").alias("source_row"), docs["text"].alias("body"))
        .select("source_row", "body", words.alias("words"), lines.alias("lines"))
        .select(
            "source_row",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _trigram_repeats(F.col("words")).cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            F.size(F.filter("words", lambda w: w.isin(STOP_FORMS))).cast("long").alias("n_stop_words"),
        )
    )


def _ratios() -> dict[str, Column]:
    def per(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    return {
        "n_words": F.col("n_words"),
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stop_word_share": per("n_stop_words", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_word_share": per("n_repeat_words", "n_words"),
    }


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the ratios that lie outside their bounds, compiled from the table of rules."""
    ratios = _ratios()
    checks = []
    for rule in rules:
        if rule.low is not None:
            checks.append(F.when(ratios[rule.ratio] < rule.low, F.lit(f"{rule.ratio} < {rule.low}")))
        if rule.high is not None:
            checks.append(F.when(ratios[rule.ratio] > rule.high, F.lit(f"{rule.ratio} > {rule.high}")))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts, the names of failed rules and the verdict for every document.

    `base_failed` marks texts that are too short or mostly repeat themselves
    whatever the table of rules says.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        text_counts(docs)
        .withColumn("base_failed", base)
        .withColumn("failed", failed_rules(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
    )


def drop_low_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents, all columns, that pass.

    The verdict is unfolded into zero or one row.  A filter on it would be pushed
    below the projection, which repeats each count wherever a rule uses it.
    """
    passed = F.when(F.col("kept"), F.array("source_row"))
    return judge(docs, rules).select(F.explode_outer(passed).alias("passed")).where("passed is not null").select("passed.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the standard table of rules."""
    return judge(documents(spark, folder)).select(
        "source_row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "failed",
        "kept",
    )
