"""Groups of spelling variants: words that differ by one letter, found by asymmetric chunks.

Of two words one edit apart, the shorter is cut into two disjoint chunks, of which the
edit leaves one whole.  The longer shows that chunk among its positional grams, at the
same place or, behind an added letter, one place on.  A chunk alone can be common to very
many words, as endings are.  So the damaged half is cut in two as well, and the chunk that
the edit left whole there must fit too.  Words meet only if they agree in both chunks;
each such pair is then checked in full.

Defined results: a null text has no words.  Repeated rows count each time.  Texts of any
length are cut between words before their words are listed.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typestats.llm.tables import Scratch, written

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_list(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of letters in the texts, lower-cased in A-Z."""
    stretches = F.regexp_extract_all("text", F.lit(f"(?s).{{1,65536}}+[{LETTERS}]*+"), F.lit(0))
    texts = docs.select("doc_id", F.explode(stretches).alias("text"))
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[{LETTERS}]+"), F.lit(0))
    return texts.select("doc_id", F.explode(words).alias("word"))


def _chunk_keys(word: Column, length: Column, added: int) -> Column:
    """What is left of a word when one of four parts is taken out, for partners `added` letters shorter.

    The parts are the halves of both halves of a word of the partner's length.  The part
    taken out is wider by the added letter, and all that follows lies one place on.
    """
    size = length - added
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    return F.array(
        *[
            F.struct(
                size.cast("int").alias("size"),
                F.lit(part).alias("part"),
                F.concat(F.substring(word, F.lit(1), cuts[part].cast("int")), F.substring(word, (cuts[part + 1] + added + 1).cast("int"), length)).alias("rest"),
            )
            for part in range(4)
        ]
    )


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """All pairs of (word, n) that differ by one inserted, deleted or replaced letter, once each: a, n_a, b, n_b."""
    length = F.char_length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.inline(_chunk_keys(F.col("word"), length, 0)))
    both = F.concat(_chunk_keys(F.col("word"), length, 0), _chunk_keys(F.col("word"), length, 1))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.inline(both))
    met = chunks.join(grams, ["size", "part", "rest"]).where((F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b")))
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").distinct()


def _with_roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last form of each chain; every pass doubles the steps taken."""
    scratch = Scratch(forms.sparkSession)
    roots, turn = scratch.write(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots-0"), 0
    while not roots.where("moved").isEmpty():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root", "left")
        turn += 1
        roots = scratch.write(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{turn}")
        scratch.remove(f"roots-{turn - 1}")
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """Every word of a list of occurrences with the near word that it is likely a variant of.

    Words need `min_length` letters and `min_count` occurrences `n`.  `n_near` is the
    number of words one edit away.  The most frequent of them is the word's `form` if it
    is `dominance` times as frequent; of equal ones, the first in code-point order.
    `root` is where following the forms ends.
    """
    counts = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = written(counts.where(F.col("n") >= min_count), "word-counts")
    sides = F.array(F.struct(F.col("a").alias("word"), (-F.col("n_b")).alias("rank"), F.col("b").alias("near")),
                    F.struct(F.col("b").alias("word"), (-F.col("n_a")).alias("rank"), F.col("a").alias("near")))
    near = one_edit_pairs(counts).select(F.inline(sides)).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct("rank", "near")).alias("best")
    )
    leads = -F.col("best.rank") >= dominance * F.col("n")
    found = written(
        counts.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _with_roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
