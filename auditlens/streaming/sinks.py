"""Exactly-once micro-batch sinks.

Every micro-batch writes its output into the folder ``batch=<id>``, replacing whatever an earlier attempt of the
same batch left there. A folder counts once its write has finished (Spark leaves ``_SUCCESS`` in it), so a stop at
any point leaves the output as the last finished batch made it, and the replayed batch completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from auditlens.sources.sinks import list_batches

FOLD_AFTER = 16


class BatchFolder:
    """The outputs of all finished micro-batches of one stream."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.columns = schema.fieldNames()

    def create(self) -> None:
        """Make the folder, so that another stream can read from it before the first batch."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch's output in place of any earlier attempt's, also when there is none this time."""
        rows.select(*self.columns).write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")

    def read(self) -> DataFrame:
        paths = [f"{self.folder}/batch={b}" for b in list_batches(self.spark, self.folder)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)


class ChangeLog:
    """A table kept as its changes: each micro-batch appends the new rows of the keys it changed.

    Spark's state store knows the rows as they stand, so a batch writes what it changed and reads nothing. Now and
    then the changes so far are folded into one row a key, which bounds what readers go through.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str | list[str]):
        self.spark = spark
        self.key = [key] if isinstance(key, str) else key
        self.columns = schema.fieldNames()
        self.stored = StructType([*schema.fields, StructField("_batch", LongType())])
        self.changes = BatchFolder(spark, f"{folder}/changes", self.stored)
        self.folds = BatchFolder(spark, f"{folder}/folded", self.stored)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        folded, waiting = self._parts(batch_id)
        if len(waiting) >= FOLD_AFTER:
            self.folds.write(self._latest(folded, waiting), max(waiting))
        self.changes.write(rows.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    def changed(self, batch_id: int) -> DataFrame:
        """The rows that a batch wrote."""
        return self.spark.read.schema(self.stored).parquet(f"{self.changes.folder}/batch={batch_id}").select(*self.columns)

    def _parts(self, before_batch: int | None) -> tuple[int | None, list[int]]:
        """The last finished fold, and the batches after it."""
        earlier = lambda batches: [b for b in batches if before_batch is None or b < before_batch]
        folded = max(earlier(list_batches(self.spark, self.folds.folder)), default=None)
        return folded, [b for b in earlier(list_batches(self.spark, self.changes.folder)) if folded is None or b > folded]

    def _latest(self, folded: int | None, batches: list[int]) -> DataFrame:
        paths = [f"{self.changes.folder}/batch={b}" for b in batches]
        if folded is not None:
            paths.append(f"{self.folds.folder}/batch={folded}")
        if not paths:
            return self.spark.createDataFrame([], self.stored)
        row = F.max_by(F.struct(*self.stored.fieldNames()), "_batch").alias("_row")
        return self.spark.read.schema(self.stored).parquet(*paths).groupBy(*self.key).agg(row).select("_row.*")

    def current(self, before_batch: int | None = None) -> DataFrame:
        """The last row of every key (or the last before a batch)."""
        return self._latest(*self._parts(before_batch)).select(*self.columns)
