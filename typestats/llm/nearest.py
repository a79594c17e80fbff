"""Exact highest inner products by a Voronoi join.

Some vectors serve as pivots, and every vector belongs to the cell of its nearest
pivot.  For a query q and a vector x of the cell of p, q·x is at most
q·p + |q| |x - p|.  The pivots are vectors too, so the k-th best of them is a score that
a query is sure to reach.  From both follows, for each group of queries and each cell, how
far from its pivot a vector must lie to matter to the group.  Only such vectors are sent
to it, in blocks sorted by that distance.

Groups hold some thousand queries of neighbouring cells.  Vectors for a group are spread
over many tasks, each of which streams its blocks past the queries, skips those that can
no longer help and hands on its best k for each query.

Defined results: a vector that is null or holds a null or a number that is not finite
takes no part, nor does a row without id.  A shorter vector counts as if zeros followed.
A query never finds rows of its own id; repeated rows are found each.  Equal scores rank
by id.  Scores are exact where products and sums are whole numbers below 2^53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typestats.llm.tables import written
from typestats.session import shuffle_partitions

PIVOTS = 128
BLOCK = 4096  # most vectors or queries that are packed together
TASK_VECTORS = 1_000_000  # vectors that one task compares with a group of queries
MOST_TASKS = 100_000
ROWS = 256  # queries whose scores are computed at a time
BLOCK_SCHEMA = "cell int, radius double, ids binary, vectors binary"


def usable(rows: DataFrame) -> DataFrame:
    """Rows of (id, vector) with an id and finite numbers only, as doubles."""
    whole = F.forall("vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))  # NaN counts as larger
    return rows.where(F.col("id").isNotNull() & F.coalesce(whole, F.lit(False))).select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Lists as the rows of a matrix, filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), dims))
    out[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _chain(pivots: np.ndarray) -> list[int]:
    """An order of the pivots in which each follows the nearest one that was left."""
    chain, left = [0], list(range(1, len(pivots)))
    while left:
        chain.append(left.pop(int(((pivots[left] - pivots[chain[-1]]) ** 2).sum(axis=1).argmin())))
    return chain


def _cells(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each vector and the distance to it."""
    cell = ((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T).argmin(axis=1)
    return cell, np.sqrt(((vectors - pivots[cell]) ** 2).sum(axis=1))


def _in_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Rows of (id, vector) with their cell and radius, sorted by them over all tasks."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), pivots.shape[1])
            cell, radius = _cells(vectors, pivots)
            packed = pa.array([v.tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(radius), batch.column("id"), packed], ["cell", "radius", "id", "vector"])

    placed = written(rows.mapInArrow(assign, "cell int, radius double, id long, vector binary"), "vectors-in-cells")
    return placed.repartitionByRange("cell", "radius", "id").sortWithinPartitions("cell", "radius", "id")


def _runs(batches: Iterator[pa.RecordBatch], block: int, by_cell: bool) -> Iterator[tuple[int, float, np.ndarray, bytes]]:
    """Consecutive rows joined up to the size of a block, of one cell only if asked: cell, largest radius, ids and vectors."""
    cell, radius, ids, vectors = -1, 0.0, [], []
    for batch in batches:
        for c, r, i, v in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if ids and (len(ids) == block or by_cell and c != cell):
                yield cell, radius, np.array(ids, np.int64), b"".join(vectors)
                radius, ids, vectors = 0.0, [], []
            cell, radius = c, max(radius, r)
            ids.append(i)
            vectors.append(v)
    if ids:
        yield cell, radius, np.array(ids, np.int64), b"".join(vectors)


def _vector_blocks(placed: DataFrame, block: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, radius, ids, vectors in _runs(batches, block, by_cell=True):
            yield pa.RecordBatch.from_pydict({"cell": pa.array([cell], pa.int32()), "radius": [radius], "ids": [ids.tobytes()], "vectors": [vectors]})

    return placed.mapInArrow(pack, BLOCK_SCHEMA)


def needed_radius(queries: np.ndarray, ids: np.ndarray, pivots: np.ndarray, pivot_ids: np.ndarray, k: int) -> np.ndarray:
    """For each cell the least distance to its pivot at which a vector may be among the best k of some query."""
    need = np.full(len(pivots), np.inf)
    for at in range(0, len(queries), ROWS):
        part = queries[at : at + ROWS]
        scores = part @ pivots.T
        others = np.where(ids[at : at + ROWS, None] == pivot_ids, -np.inf, scores)
        sure = np.partition(others, -k, axis=1)[:, -k] if len(pivots) >= k else np.full(len(part), -np.inf)
        norms = np.sqrt((part**2).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            least = (sure[:, None] - scores) / norms[:, None]
        least[(norms == 0) | np.isinf(sure)] = -np.inf
        need = np.minimum(need, least.min(axis=0))
    return need - 1e-6 * (1 + np.abs(need))  # rounding never leaves out a vector


def _query_groups(placed: DataFrame, pivots: np.ndarray, pivot_ids: np.ndarray, k: int, block: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, ids, vectors in _runs(batches, block, by_cell=False):
            need = needed_radius(np.frombuffer(vectors).reshape(len(ids), -1), ids, pivots, pivot_ids, k)
            yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "vectors": [vectors], "need": pa.array([need], pa.list_(pa.float64()))})

    groups = placed.mapInArrow(pack, "ids binary, vectors binary, need array<double>")
    return written(groups.withColumn("group", F.monotonically_increasing_id()), "query-groups")


def best_k(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to the smaller id, sorted by row and rank."""
    order = np.lexsort((ids, -scores, rows))
    rows, scores, ids = rows[order], scores[order], ids[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[keep], scores[keep], ids[keep]


class _Group:
    """The queries of a group and the best vectors that they have met so far."""

    def __init__(self, ids: bytes, vectors: bytes, k: int) -> None:
        self.ids, self.k = np.frombuffer(ids, np.int64), k
        self.queries = np.frombuffer(vectors).reshape(len(self.ids), -1)
        self.norms = np.sqrt((self.queries**2).sum(axis=1))
        self.least = np.full(len(self.ids), -np.inf)  # the k-th best score so far
        self.best = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)) for _ in range(0, len(self.ids), ROWS)]

    def meet(self, ids: np.ndarray, vectors: np.ndarray, pivot: np.ndarray, radius: float) -> None:
        reach = self.queries @ pivot + self.norms * radius
        reach += 1e-6 * (1 + np.abs(reach))
        for i, at in enumerate(range(0, len(self.ids), ROWS)):
            part = slice(at, at + ROWS)
            if (reach[part] < self.least[part]).all():
                continue
            scores = self.queries[part] @ vectors.T
            scores[self.ids[part, None] == ids] = -np.inf
            floor = self.least[part]
            if len(ids) > self.k:
                floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
            rows, columns = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
            found = (rows, scores[rows, columns], ids[columns])
            self.best[i] = rows, scores, _ = best_k(*map(np.concatenate, zip(self.best[i], found, strict=True)), self.k)
            full = np.flatnonzero(np.bincount(rows, minlength=1) == self.k)
            self.least[at + full] = scores[np.searchsorted(rows, full, "right") - 1]

    def results(self, group: int) -> Iterator[pa.RecordBatch]:
        for i, (rows, scores, ids) in enumerate(self.best):
            place = rows + i * ROWS
            yield pa.RecordBatch.from_pydict({"group": np.full(len(rows), group), "place": place, "query_id": self.ids[place], "id": ids, "score": scores})


def _match(sent: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """Stream every group's blocks past its queries; a group's queries come first."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, queries = None, None
        for batch in batches:
            for group, part, cell, radius, ids, vectors in zip(*(batch.column(i) for i in range(6)), strict=True):
                if (group.as_py(), part.as_py()) != key:
                    if queries:
                        yield from queries.results(key[0])
                    key, queries = (group.as_py(), part.as_py()), _Group(ids.as_py(), vectors.as_py(), k)
                else:
                    found = np.frombuffer(ids.as_py(), np.int64)
                    queries.meet(found, np.frombuffer(vectors.as_py()).reshape(len(found), -1), pivots[cell.as_py()], radius.as_py())
        if queries:
            yield from queries.results(key[0])

    return sent.select("group", "part", "cell", "radius", "ids", "vectors").mapInArrow(solve, "group long, place long, query_id long, id long, score double")


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 20, most_pivots: int = PIVOTS, block: int = BLOCK) -> DataFrame:
    """For each query the k vectors with the highest inner products: query_id, rank from 1, id, score.

    Both tables have the columns id and vector.  The pivots are picked by a hash of their id.
    """
    queries, vectors = usable(queries), usable(vectors)
    sizes = vectors.select(F.size("vector").alias("n")).unionByName(queries.select(F.size("vector").alias("n")))
    dims = max(1, sizes.agg(F.max("n")).first()[0] or 0)
    picked = vectors.orderBy(F.xxhash64("id"), "id").limit(most_pivots).toPandas()
    pivots, pivot_ids = np.zeros((1, dims)), np.zeros(0, np.int64)
    if len(picked):
        pivots = _matrix(pa.array(picked["vector"], pa.list_(pa.float64())), dims)
        order = _chain(pivots)
        pivots, pivot_ids = pivots[order], picked["id"].to_numpy()[order]
    groups = _query_groups(_in_cells(queries, pivots), pivots, pivot_ids, k, block)
    blocks = written(_vector_blocks(_in_cells(vectors, pivots), block), "vector-blocks")
    n_groups = max(1, groups.count())
    n_vectors = blocks.agg(F.sum(F.length("ids") / 8)).first()[0] or 0
    parts = max(math.ceil(n_vectors / TASK_VECTORS), math.ceil(shuffle_partitions(vectors.sparkSession) / n_groups))

    needs = groups.select("group", F.posexplode("need").alias("cell", "least"))
    needed = blocks.join(needs, "cell").where(F.col("radius") >= F.col("least"))
    columns = ["group", "cell", "radius", "ids", "vectors"]
    sent = needed.select(*columns, F.pmod(F.xxhash64("ids"), F.lit(parts)).alias("part"), (F.col("least") - F.col("radius")).alias("turn"))
    asked = groups.withColumns({"cell": F.lit(None).cast("int"), "radius": F.lit(None).cast("double")}).select(
        *columns, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), F.lit(None).cast("double").alias("turn")
    )
    tasks = min(n_groups * parts, MOST_TASKS)
    dealt = asked.unionByName(sent).repartitionById(tasks, F.pmod(F.hash("group") + F.col("part"), F.lit(tasks)).cast("int"))
    best = _match(dealt.sortWithinPartitions("group", "part", F.col("turn").asc_nulls_first()), pivots, k)
    order = Window.partitionBy("group", "place").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth embedding.

    Components are turned into whole 64ths, so that scores are whole numbers and equal on every machine.
    """
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    rows = usable(table).withColumn("vector", F.transform("vector", lambda x: F.floor(x * 64).cast("double")))
    best = top_inner_products(rows.where(F.col("id") % 20 == 0), rows)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
