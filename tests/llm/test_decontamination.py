import random
import re

import pytest

from salesmart.llm.decontamination import find_leaks


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items, width):
    words, hit, held = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(width, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                held |= {name} - {None}
    return len(words), len(hit), sorted(map(str, held))


@pytest.fixture()
def items(spark):
    """Made-up test items: long, short, alike, NULL, without words, and with a repeated id."""
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("abcd", k=rng.randint(4, 30)))) for i in range(40)]
    rows += [(40, "Just one, two!"), (41, None), (42, "?!"), (3, "again the SAME id"), (None, "no name")]
    rows += [(100, rows[0][1]), (43, "solo")]
    return rows, spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("most_windows", [300_000, 60])
def test_hits_equal_brute_force(documents, odd_rows, items, most_windows):
    rng = random.Random(6)
    rows, table = items
    texts = [" ".join(rng.choices("aabcd", k=rng.randint(0, 200))) for _ in range(60)]
    texts += [f"x {r[1]}. y {(r[1] or '').upper()}" for r in rows]
    texts += ["just one two three", "just one; two", "solos", "So-lo solo", "name no name"]
    given = [*enumerate(texts, 20), *(r[:2] for r in odd_rows), (20, "a repeated id: solo")]
    found = find_leaks(documents(given), table, width=6, most_windows=most_windows).collect()
    expected = [(i, *brute_force(t, rows, 6)) for i, t in given]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert any(r["n_hit"] for r in found) and not all(r["n_hit"] for r in found)


def test_empty_tables(documents, items):
    assert find_leaks(documents([]), items[1]).count() == 0
    clean = find_leaks(documents([(1, "a b c")]), items[1].where("false")).collect()
    assert [tuple(r) for r in clean] == [(1, 3, 0, [])]
