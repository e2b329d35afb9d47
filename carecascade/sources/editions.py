"""Tables that are published together: readers see all of an edition or none of it.

An edition's tables are written to a folder of its own, where no reader looks yet.
Publishing adds one row to the small table ``published`` beside it, a single file
that Spark's commit makes visible at once.  A job that dies midway therefore leaves
the edition before it in place, and its rerun publishes a complete new one.

Nothing is deleted: folders under ``editions`` that ``published`` doesn't name last can
be removed once no reader needs them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED = "number long, edition string"


def published(spark: SparkSession, folder: str) -> DataFrame:
    """(number, edition) of every edition published in ``folder``; none if there is none yet."""
    try:
        return spark.read.schema(PUBLISHED).parquet(f"{folder}/published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PUBLISHED)


def read_edition(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the edition published last."""
    last = published(spark, folder).agg(F.max(F.struct("number", "edition"))["edition"]).first()[0]
    if last is None:
        raise FileNotFoundError(f"nothing is published in {folder}")
    return spark.read.parquet(f"{folder}/editions/{last}/{table}")


class Edition:
    """A set of tables in the making."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.name = spark, folder.rstrip("/"), uuid.uuid4().hex

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write one table; returns it as written."""
        path = f"{self.folder}/editions/{self.name}/{table}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def publish(self) -> None:
        """Show all tables written so far to readers, in place of the edition before."""
        number = (published(self.spark, self.folder).agg(F.max("number")).first()[0] or 0) + 1
        row = self.spark.createDataFrame([(number, self.name)], PUBLISHED)
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/published")
