"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


# A join side is broadcast only when its measured size at run time is below this.
ADAPTIVE_BROADCAST_LIMIT = "32MB"
# The JVM never compiles a method above this many bytes; it would interpret it for every row.
# Beyond it Spark runs the operators of a stage one by one, in methods that do get compiled.
GENERATED_METHOD_LIMIT = "8000"
# Reading many small files: what opening one counts for when files are dealt to tasks (Spark's 4 MB
# would give a task 32 of them), and the most tasks that list them.
SMALL_FILE_COST = "128KB"
LISTING_TASKS = "64"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "typestats", driver_memory: str = "16g"
) -> SparkSession:
    """A session configured the way the jobs expect: UTC time, AQE on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", ADAPTIVE_BROADCAST_LIMIT)
        .config("spark.sql.codegen.hugeMethodLimit", GENERATED_METHOD_LIMIT)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables, which every executor must reach.

    That is the SparkContext's checkpoint folder, else the one that
    ``spark.checkpoint.dir`` names, else one beside the session's tables in
    ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/typestats-{name}-{uuid.uuid4().hex[:12]}"


def frozen(df: DataFrame) -> DataFrame:
    """Materialize a table that several branches of one plan read.

    Branches that need different columns of the same merge would each prune
    it differently and run it again.  Writing it once as Parquet under the
    shared checkpoint folder cuts the lineage, survives a lost executor, and
    lets each branch read back only the columns it needs.
    """
    out = scratch_path(df.sparkSession, "frozen")
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def tune(spark: SparkSession) -> None:
    """Session settings the jobs rely on for speed.

    Export parsing binds 24 columns through aliased expressions; Catalyst's
    constraint propagation multiplies those aliases combinatorially and can
    spend minutes planning a merge.  The jobs derive no filters from
    constraints, so it is switched off.

    Joins are never broadcast on a planning-time size estimate: after filters
    those estimates can be far off (they once picked the export lines, the
    largest table, as the broadcast side).  Adaptive execution still
    broadcasts a join side whose measured shuffle output is below
    ADAPTIVE_BROADCAST_LIMIT, a size checked at run time.  The only explicit
    broadcasts in the jobs are tables bounded by a partition count, and file
    headers below a measured size.

    Export files and reports are small and many, so a task reads more of them
    than by Spark's defaults.
    """
    spark.conf.set("spark.sql.files.openCostInBytes", SMALL_FILE_COST)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS)
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", GENERATED_METHOD_LIMIT)
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", ADAPTIVE_BROADCAST_LIMIT)
