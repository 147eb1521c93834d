"""SparkSession helpers: session creation, scoped configuration, and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# The JVM does not JIT-compile methods over 8000 bytes. By default, whole-stage codegen still generates them for wide
# stages, which then run several times slower than without it.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# By default, Spark keeps the shuffle files of a completed write until JVM garbage collection triggers cleanup.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    # A full feature plan compiles about 300 classes. The default cache of 100 would force recompilation in every task.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_PARTITION_BYTES = 64 * 2**20
_UNKNOWN_BYTES = 2**63 - 1


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results are independent of all session settings, including the time zone."""
    builder = SparkSession.builder.appName("barloom").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the automatic broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without scanning any data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's source tables. Unlike the output estimate, joins do not inflate it."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def estimate_input_partitions(rows: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of ``partition_bytes`` the source tables need. Return 1 if their size is unknown."""
    input_bytes = estimate_input_bytes(rows)
    return input_bytes // partition_bytes + 1 if input_bytes < _UNKNOWN_BYTES else 1


def underfills_cores(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough that standard-size partitions would leave cores idle."""
    return (
        estimate_size_bytes(rows)
        < get_parallelism(rows.sparkSession) * _PARTITION_BYTES
    )


@contextmanager
def scoped_defaults(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block, without overriding any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so data on a lost executor can be recomputed."""
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with scoped_defaults(rows.sparkSession, CODEGEN_SETTINGS | aqe_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so small jobs share the cores. Wait for all before raising any error."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under ``spark.checkpoint.dir``.

    The checkpoint directory is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barloom-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, high_cardinality_columns: Iterable[str] = ()
) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing it to shared scratch storage and reading it back.

    Parquet dictionary encoding is disabled for ``high_cardinality_columns``, whose values are known not to repeat.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    write_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name in high_cardinality_columns
    }
    with scoped_defaults(rows.sparkSession, CODEGEN_SETTINGS):
        rows.write.options(**write_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
