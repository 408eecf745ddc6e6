"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.columns import add_columns, read_table
from shelfwatch.llm.components import connected_components
from shelfwatch.session import shared_dir

_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of `text`, as a signed integer.

    A-Z are lower-cased, words are runs without ASCII white space, and each run of
    `shingle` words (the whole text if it is shorter) votes with its XXH64, seed 42. A
    bit is 1 if more than half of the votes have it. A text without words has 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    votes, n = np.zeros(64, np.int64), len(words) - size + 1
    digest = xxhash.xxh64_digest
    for at in range(0, n, _SHINGLES_AT_ONCE):
        end = min(n, at + _SHINGLES_AT_ONCE)
        runs = zip(*[words[at + k:end + k] for k in range(size)], strict=True)
        hashes = b"".join([digest(run, 42) for run in map(b" ".join, runs)])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add `simhash` (long), the fingerprint of each text."""
    return add_columns(docs, text, "simhash long",
                       lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]])


def fingerprint_links(prints: DataFrame, max_bits: int = 2, blocks: int | None = None) -> DataFrame:
    """Pairs (a, b) of different fingerprints of `prints` (simhash) with at most `max_bits` unequal bits.

    The 64 bits are cut into `blocks` blocks (two more than `max_bits` by default). Two
    fingerprints that close differ in `max_bits` blocks at most, so they agree on all
    the others: each fingerprint is keyed by every choice of that many blocks, equal
    keys are joined, and the distance is checked within the join. A pair comes from
    the first choice it agrees on only.
    """
    blocks = blocks or max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
             for chosen in combinations(range(blocks), blocks - max_bits)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("simhash").distinct().select("simhash", F.posexplode(
        F.array(*[F.col("simhash").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "block"))
    x, y = keyed.alias("x"), keyed.alias("y")
    unequal = F.expr("x.simhash ^ y.simhash")
    earlier = F.lit(False)
    for i, m in enumerate(masks):
        earlier = earlier | ((F.col("x.choice") > i) & (unequal.bitwiseAND(F.lit(m)) == 0))
    return x.join(y, (F.col("x.choice") == F.col("y.choice")) & (F.col("x.block") == F.col("y.block"))
                  & (F.col("x.simhash") < F.col("y.simhash"))
                  & (F.bit_count(unequal) <= max_bits) & ~earlier) \
        .select(F.col("x.simhash").alias("a"), F.col("y.simhash").alias("b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Return (doc_id, simhash, component_id) for each row of `docs`.

    Documents are linked when their fingerprints differ in at most `max_bits` bits;
    component_id is the least id reachable by links, the document's own included. Equal
    fingerprints are one node however many documents have them, so copies are never
    paired. Null and empty texts share fingerprint 0. Repeated rows each get a row. A null
    id is never the least unless its whole group has null ids.
    """
    marked = with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                               shingle=shingle).select("doc_id", "simhash")
    shared_dir(docs.sparkSession)
    marked = marked.checkpoint()
    prints = marked.groupBy("simhash").agg(F.min("doc_id").alias("least")).checkpoint()
    found = connected_components(fingerprint_links(prints, max_bits))
    roots = prints.join(found.withColumnRenamed("node", "simhash"), "simhash", "left") \
        .select("simhash", "least", F.coalesce("root", "simhash").alias("root"))
    least = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    member = roots.join(least, "root").select("simhash", "component_id").checkpoint()
    return marked.join(member, "simhash").select("doc_id", "simhash", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
