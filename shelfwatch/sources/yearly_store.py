"""Tables saved one part per year, in versions that are only ever added to.

A run writes the years that it changes under a version of its own; the years it leaves alone keep their files. The
list of versions is written last, so a run that stops half-way changes nothing, and any earlier state can
still be read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from shelfwatch.sources.stages import write_stage
from shelfwatch.sources.upsert import _exists

_VERSIONS = "name string, year int, run int, version string, columns string"


class YearlyStore:
    """The tables under `path` as they stood after run number `run`, or as they are now.

    One run at a time may write. `write` changes what this object reads; others see it after `commit`.
    """

    def __init__(self, spark: SparkSession, path: str, run: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        rows = []
        if _exists(spark, f"{self.path}/versions"):
            rows = spark.read.schema(_VERSIONS).parquet(f"{self.path}/versions").orderBy("run").collect()
        self.run = max((r.run for r in rows), default=0) if run is None else run
        # Version and columns of each (table, year): one entry per year, however many rows.
        self.current = {(r.name, r.year): (r.version, r.columns) for r in rows if r.run <= self.run}
        self._version = f"{self.run + 1}-{uuid.uuid4().hex[:8]}"
        self._written: list[tuple] = []

    def years(self, name: str) -> set[int]:
        """The years saved for a table, also those that hold no rows."""
        return {year for table, year in self.current if table == name}

    def write(self, name: str, rows: DataFrame, years: list[int], placed: bool = False) -> None:
        """Replace `years` of a table by `rows`, which must lie in those years; see `write_stage` for `placed`."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        write_stage(rows, f"{self.path}/{name}/version={self._version}", ["year"], placed=placed)
        for year in years:
            self.current[name, year] = self._version, columns
            self._written.append((name, year, self.run + 1, self._version, columns))

    def commit(self) -> int:
        """Make everything written current; returns the number of this run."""
        self.spark.createDataFrame(self._written, _VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        self.run += 1
        self._version, self._written = f"{self.run + 1}-{uuid.uuid4().hex[:8]}", []
        return self.run

    def read(self, name: str, years: set[int] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its years; only their folders are listed."""
        wanted: dict[str, list[int]] = {}
        columns = None
        for (table, year), (version, own) in self.current.items():
            if table == name:
                columns = own
                if years is None or year in years:
                    wanted.setdefault(version, []).append(year)
        if columns is None:
            raise ValueError(f"{self.path} holds no table {name}")
        schema = _parse_datatype_string(columns)
        if not wanted:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(StructType(schema.fields).add("version", "string")) \
            .option("basePath", f"{self.path}/{name}").parquet(*[f"{self.path}/{name}/version={v}" for v in wanted])
        current = F.lit(False)
        for version, own in wanted.items():
            current = current | ((F.col("version") == version) & F.col("year").isin(own))
        return found.where(current).select(*schema.names)
