"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.session import (
    get_parallelism,
    estimate_size_bytes,
    estimate_input_bytes,
    materialize,
    get_shuffle_partitions,
)

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 16 * 2**20

_FILE_BYTES = 16 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` (empty if null) and ``extra_cols`` to avoid collisions with operator columns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def materialize_compacted(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow shuffle output, limiting the file count based on its input size.

    Shuffle partitions are sized for the text data, so a table of ids would otherwise write one tiny file per partition.
    """
    spark = rows.sparkSession
    num_files = max(estimate_input_bytes(rows) // _FILE_BYTES, get_parallelism(spark))
    return materialize(
        (
            rows.repartition(num_files)
            if 10 * num_files < get_shuffle_partitions(spark)
            else rows
        ),
        label,
    )


def materialize_for_join(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow table before joining it to the corpus.

    Small tables are broadcast to avoid shuffling the text data. Otherwise both sides are shuffled, and because this
    side is now read directly from files, adaptive query execution can split skewed partitions.
    """
    materialized_df = materialize(rows, label)
    can_broadcast = (
        estimate_size_bytes(materialized_df) <= BROADCAST_BYTES
        and materialized_df.count() <= BROADCAST_ROWS
    )
    return F.broadcast(materialized_df) if can_broadcast else materialized_df


def join_to_documents(
    docs: DataFrame, lookup_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Nest each document in a ``doc`` struct and left-join ``lookup_df`` using null-safe equality."""
    nested_df = docs.select(F.struct("*").alias("doc"))
    return nested_df.join(
        lookup_df,
        [nested_df["doc"][key].eqNullSafe(lookup_df[key]) for key in join_keys],
        "left",
    )
