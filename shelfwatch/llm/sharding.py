"""Place rows on shards through a lookup table that changes little when shards come or go.

Each shard has its own order of preference over the slots of a prime-sized table. The shards
take turns, each claiming the first free slot in its order, until the table is full.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.columns import read_table
from shelfwatch.session import run_dir
from shelfwatch.sources.stages import write_stage


def lookup_table(shards: list[str], size: int = 65_537) -> list[int]:
    """The index of the shard that owns each slot. `size` is a prime, well above the number of shards."""
    if not 0 < len(set(shards)) == len(shards) <= size or any(size % k == 0 for k in range(2, int(size ** 0.5) + 1)):
        raise ValueError("shards must be distinct, one at least, and no more than a prime table size")
    place = [xxhash.xxh64_intdigest(name, 1) % size for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (size - 1) + 1 for name in shards]
    owner, free = [-1] * size, size
    while free:
        for shard in range(min(len(shards), free)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % size
            owner[place[shard]] = shard
            free -= 1
    return owner


def assign_shards(rows: DataFrame, key: str, shards: list[str], size: int = 65_537) -> DataFrame:
    """Add `slot` (int) and `shard` (string) to each row, by the hash of `key`.

    The table has `size` rows whatever the data, so it is broadcast and no row is shuffled. Equal
    keys share a shard, null keys too. Columns of those two names are replaced.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[k]) for slot, k in enumerate(lookup_table(shards, size))], "slot int, shard string")
    slot = F.pmod(F.xxhash64(key), F.lit(size)).cast("int")
    return rows.withColumn("slot", slot).drop("shard").join(F.broadcast(table), "slot") \
        .select(*[c for c in rows.columns if c.lower() not in ("slot", "shard")], "slot", "shard")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 64) -> DataFrame:
    """Write every document, whole, to the folder of its shard out of `shards`; return the shard of each.

    The folders lie in a fresh one under the shared folder. Large shards are split over several files.
    """
    placed = assign_shards(read_table(spark, data_dir, "documents"), "doc_id", [f"shard-{k:05d}" for k in range(shards)])
    path = run_dir(spark, "document_shards")
    write_stage(placed, path, ["shard"])
    return spark.read.schema(placed.schema).parquet(path).select("doc_id", "slot", "shard")
