import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from salesmart.llm.filter_audit import audit_orders, find_failures


def made_up(n, seed):
    """Made-up texts that fail any mix of the filters, copies and repeated ids among them."""
    rng = random.Random(seed)
    for i in range(n):
        words = rng.choices([f"w{j}" for j in range(rng.choice([20, 4000]))], k=rng.choice([40, 130]))
        text = " ".join(words)
        text = text.upper() if rng.random() < 0.3 else text
        text += rng.choice(["", "", " #"])
        yield rng.choice([i, i, max(0, i - 1)]), text
        if rng.random() < 0.3:
            yield rng.choice([i, i + n]), text


def failing(rows):
    """The failed filters of each (id, text), by their definition."""
    for id_, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 100)
        fails += "B" * (100 * len(set(words)) < 80 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text))
        fails += "D" * bool(re.search(r"[#$%&*|]", text))
        others = (o for o, t in rows if (t or "") == text and o is not None)
        yield fails + "E" * (id_ is not None and any(o < id_ for o in others))


def played_out(documents):
    """Apply every filter order one filter after another; documents are (fails, good, toxic)."""
    shapley = Counter()
    for order in map("".join, permutations("ABCDE")):
        left = documents
        for step, name in enumerate(order, 1):
            gone = [d for d in left if name in d[0]]
            left = [d for d in left if name not in d[0]]
            shapley[name] += len(gone)
            yield order, step, (
                len(left),
                len(gone),
                sum(name in d[0] for d in documents) - len(gone),
                sum(d[0] == name for d in documents),
                sum(d[1] for d in gone),
                sum(d[2] for d in gone),
            ), lambda name=name: shapley[name]


COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def test_every_step_equals_filtering_in_that_order(spark, documents):
    rows = [*made_up(60, 1), (None, "x"), (None, "x"), (3, None), (4, ""), (5, "Ünïcode É " * 60)]
    labels = [(i, i % 3 == 0, i % 7 == 0) for i in range(120)] + [(6, None, True), (None, True, True)]
    table = documents(rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    found = audit_orders(
        find_failures(table, F.col("lang")),
        spark.createDataFrame(labels, "id long, good boolean, toxic boolean"),
    ).collect()
    good = {i for i, g, _ in labels if g and i is not None}
    toxic = {i for i, _, t in labels if t and i is not None}
    judged = [(i, f, i in good, i in toxic) for (i, _), f in zip(rows, failing(rows), strict=True)]
    expected = {}
    for part in ("en", ""):
        inside = [d[1:] for d in judged if (d[0] is not None and d[0] % 2 == 0) == (part == "en")]
        steps = list(played_out(inside))
        expected |= {(part, order, step): (*n, total()) for order, step, n, total in steps}
    assert len(found) == len(expected) == 2 * 120 * 5
    assert {
        (r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in [*COLUMNS, "shapley"])
        for r in found
    } == expected


def test_odd_rows_and_empty_tables(spark, documents, odd_rows):
    no_labels = spark.createDataFrame([], "id long, good boolean, toxic boolean")
    failures = find_failures(documents(odd_rows), F.col("source"))
    fails = {r["id"]: r["fails"] for r in failures.collect()}
    assert fails[1] == 1 and fails[2] == 1 + 16 and fails[5] == 2 and fails[9] == 1 + 16
    steps = audit_orders(failures, no_labels)
    assert steps.count() == 3 * 600 and steps.where("good_lost + toxic_lost > 0").count() == 0
    assert audit_orders(find_failures(documents([]), F.col("lang")), no_labels).count() == 0
