import hashlib
import random
import re
from itertools import product

import xxhash

from salesmart.llm import neighbours
from salesmart.llm.queries import edit_and_compare
from salesmart.llm.fingerprints import simhash, within_radius


def plain_simhash(text):
    votes = [0] * 64
    for word in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()):
        hashed = xxhash.xxh64_intdigest(word.encode(), 42)
        weight = (min(len(word), 12) ** 3 + 26) // 27
        votes = [v + (weight if hashed >> i & 1 else -weight) for i, v in enumerate(votes)]
    return sum(1 << i for i, v in enumerate(votes) if v > 0)


def test_fingerprints_equal_the_definition(documents, odd_rows):
    found = simhash(documents([*odd_rows, (20, "b a"), (21, None)]), ["doc_id"]).collect()
    marks = {r["doc_id"]: r["fingerprint"] % 2**64 for r in found}
    texts = {r[0]: r[1] for r in odd_rows} | {20: "b a", 21: None}
    assert marks == {i: plain_simhash(t) for i, t in texts.items()}
    assert marks[1] == marks[2] == 0
    assert simhash(documents([]), ["doc_id"]).count() == 0


def test_all_pairs_within_the_radius_are_found_once(spark):
    rng = random.Random(9)
    marks = {rng.getrandbits(64) for _ in range(50)}
    for m in list(marks):
        for _ in range(5):
            for b in rng.sample(range(64), rng.randint(1, 5)):
                m ^= 1 << b
            marks.add(m)
    signed = [m - 2**64 if m >> 63 else m for m in marks]
    frame = lambda xs: spark.createDataFrame([(x,) for x in xs], "fingerprint long")
    found = within_radius(frame(signed[::3]), frame(signed), radius=3).collect()
    near = {(a, b) for a, b in product(signed[::3], signed) if ((a ^ b) % 2**64).bit_count() <= 3}
    assert sorted((r["query"], r["mark"]) for r in found) == sorted(near)


def test_each_document_meets_the_next_smaller_id(documents, odd_rows, monkeypatch):
    monkeypatch.setattr(neighbours, "_ROWS", 3)
    rng = random.Random(1)
    # Ids in clumps, so that some ranges hold many rows and others none.
    ids = {*range(50), *range(10**9, 10**9 + 40), *(rng.randrange(10**12) for _ in range(60))}
    rows = [(i, f"text {i}") for i in ids] + [(-1, None), (-2, ""), (None, "left out")]
    found = neighbours.with_next(documents(rows)).collect()
    order = sorted((r for r in rows if r[0] is not None), reverse=True)
    wanted = {a[0]: (a[1] or "", b[0], b[1] or "") for a, b in zip(order, order[1:] + order[:1])}
    assert {r["id"]: (r["text"], r["next_id"], r["next_text"]) for r in found} == wanted
    assert len(found) == len(order)
    alone = neighbours.with_next(documents([(4, "x")])).collect()
    assert [tuple(r) for r in alone] == [(4, "x", 4, "x")]
    assert neighbours.with_next(documents([])).count() == 0


def half_replaced(text, following):
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def edits(rows):
    """Each text's edited form by the definition, from rows in descending order."""
    texts = [t or "" for _, t in rows]
    following = texts[1:] + texts[:1]
    return sorted(
        (str(i), len(t), hashlib.sha256(half_replaced(t, n).encode()).hexdigest())
        for (i, _), t, n in zip(rows, texts, following, strict=True)
    )


def test_edited_texts_equal_their_definition(spark, documents, odd_rows):
    rows = [r[:2] for r in odd_rows] + [(20 + i, f"text {i} naïve" * i) for i in range(30)]
    found = edit_and_compare(documents(rows)).collect()
    expected = edits(sorted(rows, reverse=True))
    assert sorted((str(r["id"]), r["n_chars"], r["edited_sha256"]) for r in found) == expected
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in found)


def test_repeated_missing_and_text_ids_give_one_row_each(spark, documents):
    repeated = [(3, "a b"), (3, "c d"), (3, "c d"), (1, "e f"), (None, "g h")]
    found = edit_and_compare(documents(repeated)).collect()
    order = sorted(repeated, key=lambda r: (r[0] or 0, r[1]), reverse=True)
    assert sorted((str(r["id"]), r["n_chars"], r["edited_sha256"]) for r in found) == edits(order)
    named = spark.createDataFrame([("b", "one two"), ("a", "three"), ("c", None)], "doc_id string, text string")
    found = edit_and_compare(named).collect()
    order = [("c", None), ("b", "one two"), ("a", "three")]
    assert sorted((r["id"], r["n_chars"], r["edited_sha256"]) for r in found) == edits(order)
