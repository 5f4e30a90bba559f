import random
from itertools import combinations

import xxhash

from salesmart.llm.components import components
from salesmart.llm.near_dedup import (
    covering_masks,
    drop_near_copies,
    linked_fingerprints,
    near_duplicates,
    simhash,
)


def plain_simhash(text, n):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(nodes, linked):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_fingerprints_equal_the_definition(odd_rows):
    for _, text, _ in odd_rows:
        if text and "\x1c" in text:
            continue
        assert simhash(text, 3) % 2**64 == plain_simhash(text, 3)


def test_masks_cover_every_pair_of_bits():
    masks = covering_masks(2)
    for a, b in combinations(range(64), 2):
        assert any(not (m >> a & 1 or m >> b & 1) for m in masks)


def test_links_connect_all_within_the_radius(spark):
    rng = random.Random(5)
    marks = {rng.getrandbits(64) for _ in range(60)}
    for m in list(marks):
        for _ in range(6):
            for b in rng.sample(range(64), rng.choice([1, 2, 3])):
                m ^= 1 << b
            marks.add(m)
    signed = sorted(m - 2**64 if m >> 63 else m for m in marks)
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 2]
    edges = linked_fingerprints(spark.createDataFrame([(m,) for m in signed], "fingerprint long"), 2)
    found = [(r["a"], r["b"]) for r in edges.collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in found)
    assert smallest_reachable(signed, found) == smallest_reachable(signed, near)
    groups = {r["node"]: r["component"] for r in components(edges).collect()}
    assert {n: groups.get(n, n) for n in signed} == smallest_reachable(signed, near)


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {i: 0 for i in range(201)} | {900: 900, 901: 900}


def test_odd_rows_and_an_empty_table(documents, odd_rows):
    docs = documents([*odd_rows, (7, "the quick brown fox"), (None, "")])
    found = near_duplicates(docs)
    groups = {r["id"]: r["component_id"] for r in found.collect()}
    assert groups == {1: 1, 2: 1, 3: 1, None: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 7, 10: 10}
    kept = sorted(r["doc_id"] or 0 for r in drop_near_copies(docs, shingle=3, radius=2).collect())
    assert kept == [1, 4, 5, 6, 7, 10]
    assert near_duplicates(documents([])).count() == 0
