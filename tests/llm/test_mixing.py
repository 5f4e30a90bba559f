import random

import pytest

from salesmart.llm.mixing import mix_sources, take_mix


def wanted_targets(sizes, weights, cap):
    """Shares by weight; what exceeds a cap is shared out again until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, float(sum(sizes.values())), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] > cap * sizes[s]}
        if not over:
            return target | {s: unit * weight[s] for s in open_}
        target |= {s: cap * sizes[s] for s in over}
        left -= sum(cap * sizes[s] for s in over)
        open_ -= over
    return target


def test_sources_meet_their_targets(documents):
    rng = random.Random(3)
    counts = {"big": 900, "mid": 200, "small": 30, "tiny": 5, None: 60}
    rows = [
        (i, "w " * rng.choice([1, 3, 10, 40]), s)
        for i, s in enumerate(s for s, n in counts.items() for _ in range(n))
    ]
    found = mix_sources(documents(rows), bucket_rows=32).collect()
    sizes = {s: sum(len(r[1].split()) for r in rows if r[2] == s) for s in counts}
    wanted = wanted_targets(sizes, (5, 2, 1), 3)
    assert len(found) == len(rows)
    for source, size in sizes.items():
        own = [r for r in found if r["source"] == source]
        assert {r["source_size"] for r in own} == {size}
        assert own[0]["target"] == pytest.approx(wanted[source])
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(wanted[source], abs=10)
        assert max(r["copies"] for r in own) <= 3
    again = mix_sources(documents(rows[::-1]), bucket_rows=32).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_odd_rows_and_an_empty_table(documents, odd_rows):
    found = {r["id"]: r for r in mix_sources(documents(odd_rows)).collect()}
    assert {i: found[i]["size"] for i in (1, 2, 3, 4, 5)} == {1: 0, 2: 0, 3: 0, 4: 1, 5: 27000}
    assert len(found) == len(odd_rows)
    assert mix_sources(documents([])).count() == 0


def test_the_mixed_corpus_repeats_documents(documents):
    docs = documents([(i, "a b c", "x" if i else "y") for i in range(40)])
    mix = mix_sources(docs)
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns
    copies = {r["id"]: r["copies"] for r in mix.collect()}
    assert mixed.count() == sum(copies.values())
    assert max(copies.values()) > 1


def test_a_target_just_below_the_whole_source_takes_all_of_it(documents):
    # The target of "b" is 2/7 of 143 words: 40.86 of its 41.
    docs = documents([(i, "w", "a" if i < 102 else "b") for i in range(143)])
    found = mix_sources(docs, bucket_rows=8).collect()
    assert [r["copies"] for r in found if r["source"] == "b"] == [1] * 41
