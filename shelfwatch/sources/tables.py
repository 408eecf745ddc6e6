"""Read raw tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.schemas import LOOKUPS, SCHEMAS

# Largest lookup (rows) that is broadcast to every task.
LOOKUP_MAX_ROWS = 200_000

# Most rows that a task is to keep in a hash table at a time: some 300 MB.
ROWS_PER_TASK = 1_000_000

# Size checks already made in this process: (application, path, bound) -> within bound.
# Only the broadcast decision is remembered, never data, so a stale entry can
# cost speed but cannot change a result.
_CHECKED: dict[tuple[str, str, int], bool] = {}


class Tables:
    """Lazy accessor for the tables in one data folder.

    `Tables(spark, path).tows` reads `path/tows.parquet` with its declared
    schema. A lookup table comes back with a broadcast hint once its row
    count is checked against `lookup_max_rows`, so joins against it never
    shuffle the large side; a lookup above the bound is left to the planner
    (adaptive execution still broadcasts it if it turns out small). `end_year`
    is the last year that jobs on these tables report.
    """

    def __init__(self, spark: SparkSession, root: str, lookup_max_rows: int = LOOKUP_MAX_ROWS,
                 end_year: int = 2022):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lookup_max_rows = lookup_max_rows
        self.end_year = end_year
        self._seen: dict[str, DataFrame] = {}
        self._tasks: dict[str, int] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._seen:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.root}/{name}.parquet")
            if name in LOOKUPS and self._small(df, f"{self.root}/{name}.parquet"):
                df = F.broadcast(df)
            self._seen[name] = df
        return self._seen[name]

    def _small(self, df: DataFrame, path: str) -> bool:
        key = (self.spark.sparkContext.applicationId, path, self.lookup_max_rows)
        if key not in _CHECKED:
            _CHECKED[key] = df.limit(self.lookup_max_rows + 1).count() <= self.lookup_max_rows
        return _CHECKED[key]

    def tasks(self, name: str, rows_per_task: int = ROWS_PER_TASK) -> int | None:
        """How many tasks a table's rows are dealt to (see `stages.deal`); None if there are few rows for each core."""
        if name not in self._tasks:
            self._tasks[name] = self.read(name).count()
        tasks = -(-self._tasks[name] // rows_per_task)
        return tasks if tasks > self.spark.sparkContext.defaultParallelism else None

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
