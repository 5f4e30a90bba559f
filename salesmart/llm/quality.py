"""Quality scores from a sparse ensemble of rules over text statistics.

A text becomes a handful of statistics: shares of character classes, word and line repetition,
lengths. A forest of shallow trees is grown on labelled texts, and every path from a root to a
node becomes a rule, a conjunction of comparisons. Lasso logistic regression weighs the rules
and drops most of them. The rest compile into one Spark column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that belong to each character class.
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "blanks": b" \t\n\v\f\r",
    "stops": b".,;:",
    "shouts": b"!?",
    "bars": b"|<>{}[]\\/=_",
    "signs": b"#$%&*@^~+",
}
STATISTICS = [*_CLASSES, "log_bytes", "word_length", "distinct_words", "repeats", "distinct_lines",
              "line_words"]
_TABLE = np.zeros((256, len(_CLASSES)))
for _i, _members in enumerate(_CLASSES.values()):
    _TABLE[list(_members), _i] = 1

_NODE = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def _measure(text: str | None) -> list[float]:
    raw = (text or "").encode("utf-8", "replace")
    words, lines = raw.split(), raw.splitlines()
    size, n = max(1, len(raw)), max(1, len(words))
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _TABLE / size
    again = sum(map(bytes.__eq__, words[1:], words))
    return [
        *shares.tolist(),
        float(np.log1p(len(raw))),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        again / n,
        len(set(lines)) / max(1, len(lines)),
        n / max(1, len(lines)),
    ]


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the ``STATISTICS`` of each row's whole text; NULL counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([_measure(t) for t in batch["text"]]).reshape(-1, len(STATISTICS))
            yield pd.DataFrame(found, columns=STATISTICS).assign(id=batch["id"].to_numpy())

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(measured, f"id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass(frozen=True)
class Rule:
    """A conjunction of comparisons: (statistic, whether above, threshold)."""

    tests: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        """1.0 where all comparisons hold, else 0.0."""
        held = [F.col(s) > t if above else F.col(s) <= t for s, above, t in self.tests]
        return reduce(and_, held).cast("double")


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """All paths to inner nodes and leaves of a tree or forest as Spark ML prints it."""
    path: list[tuple[str, bool, float]] = []
    depths: list[int] = []
    found = {}
    for indent, feature, sign, threshold in _NODE.findall(description):
        while depths and depths[-1] >= len(indent):
            depths.pop()
            path.pop()
        depths.append(len(indent))
        path.append((names[int(feature)], sign == ">", float(threshold)))
        found[Rule(tuple(path))] = None
    return list(found)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the probability of label 1."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The score as an expression over the ``STATISTICS``."""
        total = sum((r.column() * w for r, w in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_rules(
    labelled: DataFrame,
    max_rows: int = 50_000,
    trees: int = 24,
    depth: int = 3,
    penalty: float = 0.0005,
) -> RuleEnsemble:
    """Fit on rows with ``id``, the ``STATISTICS`` and ``label`` (0 or 1; others are ignored).

    At most about ``max_rows`` rows are used, chosen by a hash of the id. With no rows, or only
    one kind of label, the score is the share of label 1 (0.5 with no rows).
    """
    known = labelled.where(F.col("label").isin(0, 1))
    rows, ones = known.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not rows or ones in (0, rows):
        share = min(max(float(ones) / rows, 1e-3), 1 - 1e-3) if rows else 0.5
        return RuleEnsemble(float(np.log(share / (1 - share))), {})
    if rows > max_rows:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1e6 * max_rows / rows)
    known = known.select(F.col("label").cast("double").alias("label"), *STATISTICS)
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(known)
    vectors = vectors.select("label", "features").persist()
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=64, subsamplingRate=0.7, seed=7
    ).fit(vectors)
    vectors.unpersist()
    rules = tree_rules(forest.toDebugString, STATISTICS)
    if not rules:
        return RuleEnsemble(float(np.log(ones / (rows - ones))), {})
    names = [f"r{i}" for i in range(len(rules))]
    applied = known.select("label", *[r.column().alias(n) for r, n in zip(rules, names)])
    sparse = VectorAssembler(inputCols=names, outputCol="features").transform(applied)
    fitted = LogisticRegression(
        elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60
    ).fit(sparse.select("label", "features"))
    weights = {r: float(w) for r, w in zip(rules, fitted.coefficients.toArray()) if w}
    return RuleEnsemble(float(fitted.intercept), weights)
