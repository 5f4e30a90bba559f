import hashlib
from collections import defaultdict

from salesmart.llm import exact_dedup


def test_the_largest_id_of_equal_texts_stays(documents, odd_rows, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_ROWS", 3)
    rows = [*odd_rows, *[(100 + i, f"text {i % 37}") for i in range(200)], (500, "text 1 ")]
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    found = {r["id"]: r for r in exact_dedup.find_copies(documents(rows)).collect()}
    assert len(found) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(ids), len(ids), i == max(ids))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(documents(rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(max, groups.values()))


def test_colliding_keys_are_chained(documents, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(7).cast("long"))
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, "c")]
    found = {r["id"]: r["keep_id"] for r in exact_dedup.find_copies(documents(rows)).collect()}
    assert found == {1: 3, 2: 2, 3: 3, 4: 4}


def test_copies_are_found_through_the_directory(documents, monkeypatch):
    rows = [(i, f"text {i % 50}") for i in range(300)]
    sent = exact_dedup.find_copies(documents(rows)).count()
    whole = exact_dedup.directory

    def with_a_slot_missing(*given):
        slots, bits = whole(*given)
        return slots.orderBy("slot").offset(1), bits

    monkeypatch.setattr(exact_dedup, "directory", with_a_slot_missing)
    assert exact_dedup.find_copies(documents(rows)).count() < sent == 300


def test_many_copies_of_one_text_fill_several_pages(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_ROWS", 20)
    rows = [(i, "the same" if i % 3 else f"text {i}") for i in range(300)]
    found = exact_dedup.find_copies(documents(rows)).collect()
    assert {(r["keep_id"], r["group_size"]) for r in found if r["id"] % 3} == {(299, 200)}
    assert all(r["kept"] for r in found if not r["id"] % 3)


def test_rows_are_dropped_by_id_and_text(documents):
    rows = [(1, "a"), (2, "a"), (1, "other"), (3, "b"), (3, "b"), (None, "c"), (None, "c"), (4, None)]
    kept = exact_dedup.drop_copies(documents(rows)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept if r["text"]) == [
        (0, "c"), (1, "other"), (2, "a"), (3, "b"),
    ]
    assert len(kept) == 5


def test_overfull_buckets_are_split(spark):
    keys = [(i << 56) - (1 << 63) for i in range(200)] + [1, 2, 3]
    entries = spark.createDataFrame([(k,) for k in keys], "key long")
    slots, bits = exact_dedup.directory(entries, 20)
    rows = slots.collect()
    held = defaultdict(int)
    for r in rows:
        depth = r["depth"]
        assert r["slot"] >> (bits - depth) == r["prefix"]
        held[depth, r["prefix"]] += sum((k % 2**64) >> (64 - bits) == r["slot"] for k in keys)
    assert sum(held.values()) == len(keys)
    assert max(held.values()) <= 20


def test_repeated_and_missing_ids_and_an_empty_table(documents):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, None)]
    found = exact_dedup.find_copies(documents(rows)).collect()
    assert sorted((str(r["id"]), str(r["keep_id"]), r["kept"]) for r in found) == [
        ("1", "1", True), ("1", "1", True), ("None", "1", False),
        ("None", "None", True), ("None", "None", True),
    ]
    assert exact_dedup.find_copies(documents([])).count() == 0


def test_copies_go_with_one_shuffle_of_texts_however_many_there_are(documents, spark):
    rows = [(i, f"text {i % 40}") for i in range(400)]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        kept = exact_dedup.drop_copies(documents(rows))
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(360, 400))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sum("Exchange hashpartitioning" in line for line in plan.splitlines()) == 1
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_one_row_is_left_of_copies_on_several_pages(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_ROWS", 20)
    rows = [(i, "the same" if i % 3 else f"text {i}") for i in range(300)]
    kept = exact_dedup.drop_copies(documents(rows)).collect()
    assert sorted(r["doc_id"] for r in kept) == [*range(0, 299, 3), 299]
