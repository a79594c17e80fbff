"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A text gets a few small collections of minhashes.  A table key joins two of the
collections, so 16 collections serve 120 tables, and 48 hashes do the work of 720.
Two texts of similarity 0.8 share a key with a probability above 0.9998.

Texts that share keys, directly or through others, form families.  Only their
texts are read again, and each family is compared on its full sets, in blocks that
bound the memory of a task.  In a block, only texts that share one of their rarest
shingles are compared.  Equal sets are compared once for all their documents.

Defined results: a text without words, or null, has an empty set and no links.  A
row without doc_id has no links either.  Rows that repeat a doc_id share its
component.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typestats.llm.bytehash import mixed
from typestats.llm.components import connected_components
from typestats.llm.shingles import shingle_sets
from typestats.llm.tables import documents, id_and_text, keep_rows, written

COLLECTIONS = 16
HASHES = 3  # in each collection
BLOCK_SHINGLES = 500_000
SET = ["n_shingles", "set_a", "set_b"]

_random = np.random.Generator(np.random.PCG64(77))
MULTIPLIERS = _random.integers(0, 2**64, COLLECTIONS * HASHES, dtype=np.uint64) | np.uint64(1)
PLACES = _random.integers(0, 2**64, HASHES, dtype=np.uint64) | np.uint64(1)


def minhash_collections(shingles: np.ndarray) -> np.ndarray:
    """One number for each collection; it stands for the collection's minhashes together."""
    least = np.full(len(MULTIPLIERS), 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 10_000):
        np.minimum(least, (shingles[at : at + 10_000, None] * MULTIPLIERS).min(axis=0), out=least)
    return mixed((least.reshape(COLLECTIONS, HASHES) * PLACES).sum(axis=1, dtype=np.uint64))


def _sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Size and digest of every document's shingle set, and its minhash collections."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), shingle_words):
                sizes.append(len(shingles))
                digests.append((shingles.sum(dtype=np.uint64), mixed(shingles).sum(dtype=np.uint64)))
                keys.append(minhash_collections(shingles).view(np.int64) if len(shingles) else None)
            a, b = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64).T
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_a": np.ascontiguousarray(a),
                    "set_b": np.ascontiguousarray(b),
                    "keys": pa.array(keys, pa.list_(pa.int64())),
                }
            )

    return id_and_text(docs).mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>")


def _families(sets: DataFrame) -> DataFrame:
    """(node, component) of the sets that share table keys."""
    collections = sets.select("doc_id", F.posexplode("keys").alias("place", "key"))
    shared = collections.groupBy("place", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    usable = (
        collections.join(shared, ["place", "key"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "key"))).alias("keys"))
    )
    pairs = F.flatten(
        F.transform("keys", lambda x, i: F.transform(F.slice("keys", i + 2, COLLECTIONS), lambda y: F.xxhash64(x, y)))
    )
    tables = written(usable.where(F.size("keys") > 1).select("doc_id", F.explode(pairs).alias("table_key")), "table-keys")
    least = tables.groupBy("table_key").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return connected_components(tables.join(least, "table_key").select(F.col("doc_id").alias("a"), "b"))


def linked_rows(sets: list[np.ndarray], apart: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links that join the rows whose sets are similar enough; `apart` numbers blocks to compare with each other only.

    Only rows that share one of their rarest shingles are compared.  Of n shingles
    a similar set must hold `percent` in a hundred, so it holds one of the rarest
    n - n * percent / 100 + 1 as well, and that one is among its own rarest.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, flat, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(counts), np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    of_row = np.repeat(np.arange(len(sets)), sizes)
    flat = rarity[flat]
    flat = flat[np.lexsort((flat, of_row))]  # each row's shingles, rarest first
    rare = np.arange(len(flat)) - starts[of_row] < (sizes - -(-sizes * percent // 100) + 1)[of_row]
    order = np.argsort(flat[rare], kind="stable")
    holders, bounds = of_row[rare][order], np.searchsorted(flat[rare][order], np.arange(len(counts) + 1))
    marked, group, links = np.zeros(len(counts), bool), np.arange(len(sets)), []
    members = [[row] for row in range(len(sets))]
    shared = np.diff(bounds) > 1
    for row in range(len(sets) - 1):
        own = flat[starts[row] : starts[row] + sizes[row]]
        rarest = own[: sizes[row] - -(-sizes[row] * percent // 100) + 1]
        near = [holders[bounds[s] : bounds[s + 1]] for s in rarest[shared[rarest]]]
        if not near:
            continue
        near = np.concatenate(near)
        near = near[(near > row) & (group[near] != group[row])]
        if apart is not None:
            near = near[apart[near] != apart[row]]
        marked[own] = True
        for other in np.unique(near).tolist():
            common = np.count_nonzero(marked[flat[starts[other] : starts[other] + sizes[other]]])
            if group[other] != group[row] and 100 * common >= percent * (sizes[row] + sizes[other] - common):
                links.append((row, other))
                small, large = sorted((group[row], group[other]), key=lambda g: len(members[g]))
                group[members[small]] = large
                members[large] += members[small]
        marked[own] = False
    return links


def _confirmed(docs: DataFrame, families: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between members of a family, found by comparing full sets."""
    sizes = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    # Texts move by shuffle whatever the number of members, which grows with them.
    compared = (
        id_and_text(docs)
        .join(members.hint("merge"), "doc_id")
        .select("doc_id", "text", "family", "block", other)
        .select("doc_id", "text", "block", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(group: pa.Table) -> pa.Table:
        ids, texts = group.column("doc_id").to_numpy(), group.column("text").combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
        sets = list(shingle_sets(texts, shingle_words))
        filled = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)  # a doc_id may also have a text without words
        ids = ids[filled]
        apart = group.column("block").to_numpy()[filled] if group.column("low")[0] != group.column("high")[0] else None
        links = np.array(linked_rows([sets[i] for i in filled], apart, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return compared.groupBy("family", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: set size, smallest doc_id that links lead to, and whether it is that one."""
    sketches = written(_sketch(docs, shingle_words), "minhash")
    sets = (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*SET)
        .agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    )
    sets = written(sets, "distinct-sets")
    families = _families(sets).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    families = written(families.join(sets.select("doc_id", "n_shingles"), "doc_id"), "families")
    # A doc_id with several texts joins the groups of all of them.
    repeated = sketches.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and doc_id is not null")
    own = sketches.join(repeated, "doc_id").select(F.col("doc_id").alias("a"), *SET).distinct()
    own = own.join(sets.select(*SET, F.col("doc_id").alias("b")), SET).select("a", "b")
    links = written(_confirmed(docs, families, shingle_words, percent).unionByName(own), "links")
    groups = written(connected_components(links), "groups")
    of_set = sets.join(groups, sets["doc_id"] == groups["node"], "left").select(
        *SET, F.coalesce("component", "doc_id").alias("of_set")
    )
    of_id = groups.join(repeated, groups["node"] == repeated["doc_id"], "left_semi").select(
        F.col("node").alias("doc_id"), F.col("component").alias("of_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("of_id", "of_set", "doc_id"))
    return sketches.join(of_set, SET, "left").join(of_id, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with one row left of each group of near-duplicates."""
    return keep_rows(docs, lambda texts: near_duplicates(texts).where("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(documents(spark, folder), shingle_words=4)
