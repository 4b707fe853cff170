"""Intermediate tables of one job, written to the shared folder and read back.

Writing a table cuts the lineage: an executor lost later costs a re-read instead of a
recomputation.  It also gives the optimizer the table's true size, so a small side is
broadcast and a large one is shuffled without hints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paysentry.workspace import shared_root


class Scratch:
    """A private folder for the tables of one job.

    ``save`` writes a table and returns it as read back.  ``drop`` deletes a table that this
    object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = f"{shared_root(spark)}/scratch/{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{len(self._paths)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths[id(table)])
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
