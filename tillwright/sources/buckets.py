"""Bucketed Parquet storage for shuffle-free joins and aggregations on the bucket keys."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwright.sources.files import Location


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet folder hash-bucketed and sorted by the non-null ``keys``, with one file per bucket."""

    location: Location
    schema: str
    keys: Sequence[str]
    n_buckets: int

    @staticmethod
    def most_buckets(spark: SparkSession) -> int:
        return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))

    def write(self, df: DataFrame) -> None:
        """Write ``df`` to the folder, which must not already exist."""
        if self.location.exists():
            raise FileExistsError(self.location.path)
        writer = df.repartition(self.n_buckets, *self.keys).write.bucketBy(
            self.n_buckets, *self.keys
        )
        with self._table_name() as name:
            writer.sortBy(*self.keys).saveAsTable(
                name, format="parquet", path=self.location.path
            )

    def read(self) -> DataFrame:
        keys = ", ".join(self.keys)
        path = self.location.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.location.spark.sql(
                f"""CREATE TABLE {name} ({self.schema}) USING parquet
                CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.n_buckets} BUCKETS LOCATION '{path}'"""
            )
            # Spark 4.1 wrongly assumes that a union of bare columnar scans preserves bucketing, which produces
            # incorrect aggregates. Any filter forces a row-based union, which does preserve bucketing.
            return self.location.spark.table(name).dropna(subset=list(self.keys))

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Dropping the external table keeps its files."""
        name = f"buckets_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.location.spark.sql(f"DROP TABLE IF EXISTS {name}")
