import random

from pyspark.sql import functions as F

from salesmart.llm.quality import STATISTICS, RuleEnsemble, Rule, fit_rules, statistics, tree_rules


def made_up(n, seed):
    """Made-up prose (label 1) and shouting or repeating junk (label 0)."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(400)]
    for i in range(n):
        text = " ".join(rng.choices(words, k=rng.randint(5, 80)))
        kind = i % 4
        yield i, text.upper() if kind == 0 else f"{words[i % 400]} " * 30 if kind == 1 else text, kind > 1


def test_held_out_texts_are_told_apart(spark, documents):
    rows = list(made_up(600, 4))
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows], "of long, label int")
    measured = statistics(documents([r[:2] for r in rows]))
    labelled = measured.join(labels, F.col("id") == F.col("of"))
    model = fit_rules(labelled.where("id < 400"), trees=8)
    tested = labelled.where("id >= 400").select("label", model.score().alias("score")).collect()
    assert sum((r["score"] > 0.5) == r["label"] for r in tested) >= 0.97 * len(tested)
    assert 0 < len(model.weights) < 60


def test_tree_paths_become_rules():
    printed = """Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 > 2.0)
      Predict: 1.0
     Else (feature 1 <= 2.0)
      Predict: 0.0
    Else (feature 0 > 0.5)
     Predict: 0.0
"""
    assert [r.tests for r in tree_rules(printed, ["a", "b"])] == [
        (("a", False, 0.5),),
        (("a", False, 0.5), ("b", True, 2.0)),
        (("a", False, 0.5), ("b", False, 2.0)),
        (("a", True, 0.5),),
    ]


def test_odd_rows_empty_tables_and_one_sided_labels(documents, odd_rows):
    measured = statistics(documents(odd_rows))
    model = RuleEnsemble(0.2, {Rule((("upper", False, 0.5),)): 1.0})
    scores = [r["s"] for r in measured.select(model.score().alias("s")).collect()]
    assert len(scores) == len(odd_rows)
    assert all(0 < s < 1 for s in scores)
    assert measured.where(" AND ".join(f"{s} IS NOT NULL" for s in STATISTICS)).count() == 10
    nothing = fit_rules(measured.where("false").withColumn("label", F.lit(1)))
    assert (nothing.intercept, nothing.weights) == (0.0, {})
    assert fit_rules(measured.withColumn("label", F.lit(1))).intercept > 3
    assert statistics(documents([])).count() == 0
