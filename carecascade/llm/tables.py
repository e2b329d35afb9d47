"""Shared reading and checkpointing for the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.session import cut_lineage, output_root

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a data folder, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder, which every executor can read."""
    return cut_lineage(df, output_root(df.sparkSession) + "/checkpoints")


def dealt_apart(groups: DataFrame, *keys: str) -> DataFrame:
    """One row per key, moved away from where its rows were grouped.

    Joined as they are, the grouped rows would tie the other side to their
    partitions; dealt anew, both sides are shuffled for the join and adaptive
    execution can split a key that holds a large share of the other side.
    """
    return groups.repartition(F.xxhash64(*keys))


def sha256_hex(value: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a string or binary column."""
    return F.sha2(value.cast("binary"), 256)
