"""Which labelled rows a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that isn't learned from, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def balanced_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each value of `label`, or all it has; rows without a label are left out.

    A row is chosen by the hash of `key`, so the choice is the same on every run.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    chosen = F.lit(False)
    for value, n in counts:
        bound = int(min(1.0, per_label / n) * (1 << 30))
        chosen = chosen | ((F.col(label) == value) & (F.pmod(F.xxhash64(key), F.lit(1 << 30)) < bound))
    return rows.where(chosen)
