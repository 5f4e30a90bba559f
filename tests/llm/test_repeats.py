import random

import numpy as np

from salesmart.llm.repeats import _grams, _least, remove_repeats, runs


def plainly(rows, width):
    """Mark every byte of a string that starts in a document with a smaller id."""
    first = {}
    for i, text in rows:
        raw = (text or "").encode()
        for p in range(len(raw) - width + 1):
            s = raw[p : p + width]
            first[s] = min(first.get(s, i), i)
    for i, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - width + 1):
            if first[raw[p : p + width]] < i:
                gone[p : p + width] = [True] * width
        edges = [p for p in range(len(raw) + 1) if (p > 0 and gone[p - 1]) != (p < len(raw) and gone[p])]
        spans = list(zip(edges[::2], edges[1::2]))
        yield i, len(raw), spans, bytes(b for b, g in zip(raw, gone) if not g)


def result(docs, **options):
    return sorted(
        (r["id"], r["n_bytes"], [(s["start"], s["end"]) for s in r["removed"]], bytes(r["kept"]))
        for r in remove_repeats(docs, **options).collect()
    )


def test_equals_the_definition(documents):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abéd", k=rng.randint(1, 5)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 40))) for _ in range(12)]
    passages += ["x" * 150, "ab" * 60, ("line of text that comes again\n") * 4]
    rows = [(3, None), (5, ""), (6, "x" * 49), (7, "x" * 50), (8, "x" * 51)]
    for i in range(70):
        parts = [rng.choice(passages)[rng.randint(0, 9) :] if rng.random() < 0.5 else
                 " ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(4)]
        rows.append((i * 7 + 20, " ".join(parts)))
    rows += [(600 + i, rows[30][1]) for i in range(4)]
    rng.shuffle(rows)
    assert result(documents(rows)) == sorted(plainly(rows, 50))


def test_digits_do_not_depend_on_blocks_or_place(monkeypatch):
    raw = random.Random(1).randbytes(400) * 2
    data = np.frombuffer(raw, np.uint8)
    assert (_grams(data, 20)[:381] == _grams(data[:400], 20)).all()
    values = _grams(data, 20)
    assert _least(values, 31).tolist() == [min(values[i : i + 31]) for i in range(len(values) - 30)]
    suffixes = np.arange(len(raw) - 49)

    def spread():
        digits, _, lengths, _ = runs(np.frombuffer(raw, np.uint8), suffixes, 50, 20)
        return np.repeat(digits, lengths).tolist()

    before = spread()
    monkeypatch.setattr("salesmart.llm.repeats._BLOCK", 97)
    assert spread() == before


def test_repeated_and_missing_ids_and_an_empty_table(documents, odd_rows):
    long = "a passage of more than fifty bytes that stands in several documents"
    rows = [(1, long), (1, long), (1, long + "!"), (None, long), (2, long)]
    found = remove_repeats(documents(rows)).collect()
    assert sorted((str(r["id"]), len(r["kept"])) for r in found) == [
        ("1", 67), ("1", 67), ("1", 68), ("2", 0), ("None", 67),
    ]
    assert len(result(documents(odd_rows))) == len(odd_rows)
    assert remove_repeats(documents([])).count() == 0
