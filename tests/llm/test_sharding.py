from __future__ import annotations

from collections import Counter

from shelfwatch.llm.sharding import assign_shards, document_shards, lookup_table


def test_table_is_even_and_stable():
    names = [f"s{k}" for k in range(20)]
    table = lookup_table(names, 4099)
    counts = Counter(table)
    assert set(counts) == set(range(20)) and max(counts.values()) - min(counts.values()) <= 1
    fewer = lookup_table(names[:-1], 4099)
    assert sum(a != b for a, b in zip(table, fewer) if a != 19) < 0.1 * 4099


def test_every_row_gets_the_shard_of_its_key(spark):
    rows = spark.createDataFrame([(i % 500 or None, "x", "y") for i in range(2000)], "k long, shard string, slot string")
    got = assign_shards(rows, "k", ["a", "b", "c"], 101).collect()
    table = lookup_table(["a", "b", "c"], 101)
    assert len(got) == 2000 and all(r.shard == "abc"[table[r.slot]] for r in got)
    assert len({(r.k, r.shard) for r in got}) == 500
    assert assign_shards(rows.limit(0), "k", ["a"]).count() == 0
    assert {r.slot for r in assign_shards(rows, "shard", ["a", "b"], 101).collect()} == {
        rows.selectExpr("cast(pmod(xxhash64('x'), 101) as int)").first()[0]}


def test_whole_documents_are_written_by_shard(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}" if i % 9 else None) for i in range(300)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = document_shards(spark, str(tmp_path), 5)
    assert got.columns == ["doc_id", "slot", "shard"]
    written = {r.doc_id: r.text for path in got.inputFiles() for r in spark.read.parquet(path).collect()}
    assert written == {r.doc_id: r.text for r in docs.collect()}
    assert all(f"/shard={r.shard}/" in r.path for r in got.selectExpr("shard", "input_file_name() path").collect())
