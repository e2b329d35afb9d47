"""Load register tables from a relational database in parallel partitions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.sources.register import OPTIONAL_COLUMNS, REGISTER_COLUMNS, REGISTER_TABLES, conform


def load_register_jdbc(spark: SparkSession, url: str, tables: Iterable[str] | None = None,
                       partition_column: str | None = None, lower_bound: int | None = None,
                       upper_bound: int | None = None, num_partitions: int = 8,
                       properties: dict[str, str] | None = None,
                       table_names: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Read register tables over JDBC, every column as text.

    With ``partition_column`` and bounds, each table is fetched by
    ``num_partitions`` parallel range queries on that numeric column (for
    example a numeric patient id); without them each table is one query.
    ``table_names`` maps register names to database table names.
    """
    names = list(tables) if tables is not None else list(REGISTER_TABLES)
    props = dict(properties or {})
    out = {}
    for name in names:
        db_table = (table_names or {}).get(name, name.upper())
        if partition_column is not None and lower_bound is not None and upper_bound is not None:
            df = spark.read.jdbc(url, db_table, column=partition_column, lowerBound=lower_bound,
                                 upperBound=upper_bound, numPartitions=num_partitions, properties=props)
        else:
            df = spark.read.jdbc(url, db_table, properties=props)
        df = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
        out[name] = conform(df, REGISTER_COLUMNS.get(name, []), OPTIONAL_COLUMNS.get(name, []), name)
    return out
