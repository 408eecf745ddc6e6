"""Running record-era landings from a stream of landing records.

Records arrive as Parquet files in entry order. Each micro-batch is
de-duplicated on record_id (every id seen stays in the state, so files may come
in any order; see `build_session` for the store that keeps it on disk), filtered by the record-era rules, mapped to landings codes through a
broadcast lookup, and reduced to partial sums per (year, unit, code) in exact
decimals. Every batch attempt writes its partial sums to its own folder; a
batch replayed after a restart writes identical sums, and readers keep one
attempt per batch, so totals neither lose nor double-count records. Late
records (entered years after landing) count toward their landing year.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions import constants as K
from shelfwatch.operators.landings import record_tonnes
from shelfwatch.sources.schemas import CATCH_RECORDS


def record_era_rows(records: DataFrame, code_maps: DataFrame, end_year: int = 2022,
                    first_year: int = K.RECORD_FIRST_YEAR, divisions=K.RECORD_DIVISIONS,
                    excluded_category: str = "OTHER") -> DataFrame:
    """Record-era rows with their landings code and per-record tonnes (decimal)."""
    codes = (code_maps.filter(F.col("era") == "record")
             .select("source_code", "code").dropDuplicates(["source_code"]))
    kept = records.filter(F.col("year").between(first_year, end_year)
                          & F.upper("division").isin(*divisions)
                          & F.col("category").isNotNull() & (F.col("category") != excluded_category))
    return kept.join(codes, "source_code").select("year", "unit", "code", record_tonnes().alias("tonnes"))


def start_record_stream(spark: SparkSession, source_dir: str, code_maps: DataFrame, state_dir: str,
                        end_year: int = 2022, files_per_batch: int = 1,
                        available_now: bool = True,
                        max_batches: int | None = None):
    """Start the stream; returns the StreamingQuery. Sums land in `state_dir/sums`."""
    sums_dir = f"{state_dir}/sums"
    stream = (spark.readStream.schema(CATCH_RECORDS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    unique = stream.dropDuplicates(["record_id"])
    rows = record_era_rows(unique, code_maps, end_year)
    seen = {"n": 0}

    def write_partial(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and seen["n"] >= max_batches:
            raise StopStream(batch_id)
        seen["n"] += 1
        (batch.groupBy("year", "unit", "code").agg(F.sum("tonnes").alias("tonnes"))
         .write.parquet(f"{sums_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"))

    writer = (rows.writeStream.foreachBatch(write_partial)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


class StopStream(Exception):
    """Raised inside a batch to simulate the stream stopping before that batch commits."""


def run_record_stream(spark: SparkSession, source_dir: str, code_maps: DataFrame, state_dir: str,
                      end_year: int = 2022, files_per_batch: int = 1,
                      max_batches: int | None = None) -> None:
    """Run the stream until its input is consumed (or `max_batches` batches have committed)."""
    q = start_record_stream(spark, source_dir, code_maps, state_dir, end_year, files_per_batch,
                            max_batches=max_batches)
    try:
        q.awaitTermination()
    except Exception as e:
        if max_batches is None or "StopStream" not in str(e):
            raise


def running_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Totals per (year, unit, code) so far: one committed attempt per batch, summed."""
    sums = spark.read.parquet(f"{state_dir}/sums")
    first = Window.partitionBy("batch_id")
    one = sums.withColumn("_keep", F.col("attempt") == F.min("attempt").over(first)).filter("_keep")
    return (one.groupBy("year", "unit", "code")
            .agg(F.sum("tonnes").cast("double").alias("catch_t")))
