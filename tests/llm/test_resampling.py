import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from salesmart.llm.resampling import draw, weigh


def run_features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = words + [" ".join(pair) for pair in zip(words, words[1:], strict=False)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def brute_force(rows, target, percent, least_words, seed):
    features = [run_features(text) for _, text in rows]
    corpus = Counter(b for _, found in features for b in found)
    wanted = Counter(b for text in target for b in run_features(text)[1])
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    scored = []
    for (id_, _), (n_words, found) in zip(rows, features, strict=True):
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
            for b in found
        ]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{id_}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((id_, n_words, len(found), weight, score))
    able = sorted((r for r in scored if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: i for i, r in enumerate(able[: len(able) * percent // 100], 1)}
    return {(*r, ranks.get(r[0])) for r in scored}


def made_up(n, words, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(n)]


def test_draw_equals_brute_force_and_prefers_the_target(spark, documents, odd_rows):
    common = [f"Word{i}" for i in range(50)] + ["naïve", "don't", "ÀB"]
    special = common[:5] + ["prüfung", "42"]
    texts = made_up(300, common, 1) + made_up(300, special, 2)
    rows = [*enumerate(texts, 100), *(r[:2] for r in odd_rows)]
    target = made_up(40, special, 3) + [None, ""]
    weighed = weigh(documents(rows), spark.createDataFrame([(t,) for t in target], "text string"))
    found = {tuple(r) for r in draw(weighed, 25, 20, 7).collect()}
    assert found == brute_force(rows, target, 25, 20, 7)
    drawn = [r[0] for r in found if r[5] is not None]
    assert sum(id_ >= 400 for id_ in drawn) > 0.75 * len(drawn)


def test_equal_scores_repeated_and_missing_ids(spark):
    rows = [(5, 20, 39, 0)] * 4 + [(None, 20, 39, 0)] * 4 + [(6, 3, 5, 9)]
    weighed = spark.createDataFrame(rows, "id long, n_words long, n_features long, weight long")
    found = draw(weighed, 75, 20, 7).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5, 6]
    assert [r["rank"] for r in found if r["id"] == 6] == [None]


def test_empty_tables(spark, documents):
    nothing = documents([])
    assert draw(weigh(nothing, nothing), 25, 20, 7).count() == 0
    alone = draw(weigh(documents([(1, "one two " * 20)]), nothing), 100, 20, 7).collect()
    assert [(r["id"], r["n_features"], r["rank"]) for r in alone] == [(1, 79, 1)]
