from collections import Counter

from pyspark.sql import functions as F

from salesmart.llm import sharding


def test_every_shard_has_the_mixture(documents, monkeypatch):
    monkeypatch.setattr(sharding, "_BUCKET_ROWS", 50)
    rows = [(i, f"text {i}", "abc"[min(i % 10, 7) // 3]) for i in range(1003)]
    found = sharding.interleave(documents(rows), 7, {"text": F.col("text")}).collect()
    source = {r[0]: r[2] for r in rows}
    shards = {s: [r for r in found if r["shard"] == s] for s in range(7)}
    assert sorted(r["id"] for r in found) == [r[0] for r in rows]
    assert {len(x) for x in shards.values()} == {143, 144}
    whole = Counter(source.values())
    for x in shards.values():
        assert sorted(r["slot"] for r in x) == list(range(len(x)))
        mixture = Counter(source[r["id"]] for r in x)
        assert all(abs(mixture[s] - whole[s] / 7) <= 2 for s in whole)


def test_odd_rows_few_rows_and_an_empty_table(documents, odd_rows):
    rows = [*odd_rows, odd_rows[3], (None, None, None)]
    found = sharding.interleave(documents(rows), 40, {}).collect()
    assert len(found) == len(rows)
    assert len({r["shard"] for r in found}) == len(rows)
    assert {r["slot"] for r in found} == {0}
    assert sharding.interleave(documents([]), 40, {}).count() == 0


def test_written_shards_hold_all_columns_in_order(spark, documents, odd_rows, scratch):
    docs = documents(odd_rows)
    sharding.write_shards(docs, 3, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.select(docs.columns).exceptAll(docs).count() == 0
    assert back.count() == len(odd_rows)
    assert back.select("shard").distinct().count() == 3
