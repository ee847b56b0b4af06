"""A store of datasets by filing period, published in editions.

An edition is written in full to a folder of its own and then published by adding rows to one small table, in a single
commit.  Readers see the newest published edition of each dataset, so they find all of it or none.  Earlier editions
stay.  Publishing again after a crash is safe: what was written and not published is never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balanza.sources import folders

PUBLISHED_SCHEMA = "period int, dataset string, edition string"
WRITERS = 4


def all_done(jobs: Iterable[Callable[[], object]]) -> list:
    """Run small Spark jobs side by side; an error of any is raised once all have ended."""
    with ThreadPoolExecutor(WRITERS) as pool:
        return [x.result() for x in [pool.submit(job) for job in jobs]]


class Editions:
    """Datasets under ``path``, each by period and edition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def new(self) -> str:
        """Name of a new edition; later ones sort after earlier ones."""
        return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"

    def folder(self, p: int, edition: str) -> str:
        return f"{self.path}/{int(p)}/{edition}"

    def write(self, p: int, edition: str, datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Store the datasets without publishing them, and return them as stored."""
        paths = {name: f"{self.folder(p, edition)}/{name}" for name in datasets}
        all_done([lambda df=df, path=paths[name]: df.write.parquet(path) for name, df in datasets.items()])
        return {name: self.spark.read.schema(df.schema).parquet(paths[name]) for name, df in datasets.items()}

    def publish(self, p: int, edition: str, datasets: Iterable[str]) -> None:
        """Make datasets of an edition the ones that readers see, all at once."""
        self.publish_all({p: edition}, datasets)

    def publish_all(self, editions: Mapping[int, str], datasets: Iterable[str]) -> None:
        """Publish the same datasets of one edition per period, all in one commit."""
        names = list(datasets)
        if editions and names:
            rows = self.spark.createDataFrame([(int(p), name, edition) for p, edition in editions.items() for name in names], PUBLISHED_SCHEMA)
            rows.coalesce(1).write.mode("append").parquet(f"{self.path}/published")

    def published(self) -> DataFrame:
        """The newest edition of every published dataset: ``period``, ``dataset``, ``edition``."""
        path = f"{self.path}/published"
        if not folders.exists(self.spark, path):
            return self.spark.createDataFrame([], PUBLISHED_SCHEMA)
        return self.spark.read.schema(PUBLISHED_SCHEMA).parquet(path).groupBy("period", "dataset").agg(F.max("edition").alias("edition"))

    def read(self, p: int, without: Iterable[str] = ()) -> dict[str, DataFrame]:
        """The published datasets of ``p`` by name, but for some names, with the columns that they were stored with."""
        rows = self.published().where(F.col("period") == int(p)).collect()
        found = sorted((r["dataset"], r["edition"]) for r in rows if r["dataset"] not in set(without))
        return {name: self.spark.read.parquet(f"{self.folder(p, edition)}/{name}") for name, edition in found}
