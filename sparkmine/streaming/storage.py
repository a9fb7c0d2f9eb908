"""Per-micro-batch tables written idempotently by batch id.

``foreachBatch`` runs a batch at least once: after a failure Spark replays the
same batch id with the same input. Each output of batch ``n`` goes to its own
folder ``<root>/<name>/batch_id=<n>`` and is overwritten on replay, so a
replay replaces its earlier attempt instead of adding rows. Readers see the
union over batch folders as one table with a ``batch_id`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


class BatchLog:
    """Tables made of per-batch folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, name: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def read(
        self,
        name: str,
        schema: T.StructType,
        before: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """The union of the batch folders of ``name`` (only batches < ``before`` if given).

        ``schema`` lists the data columns; ``batch_id`` and the ``partition_by``
        columns (all longs) are added as partition columns.
        """
        path = f"{self.root}/{name}"
        full = T.StructType(
            list(schema.fields)
            + [T.StructField("batch_id", T.LongType())]
            + [T.StructField(c, T.LongType()) for c in partition_by]
        )
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).parquet(path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df
