"""A text quality score from a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts.  Every path from a
root to a node is a rule: a conjunction of thresholds.  A logistic regression
with lasso penalty weighs the rules and drops most of them.  What remains is a
sum of weighted conditions, compiled into one column expression, so scoring
needs no model at run time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.quality_rules import CLASSES, class_counts
from tickforge.llm.texts import bound_batches

STATISTICS = ("words", "word_length", "distinct_words", "repeated_neighbours", "lone_symbols",
              "line_words", *[f"{name}_share" for name in CLASSES])


def statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for one text; all 0 for an empty one."""
    data = text.encode("utf-8", "replace")
    found = data.split()
    n, letters = len(found), class_counts(data)
    total = max(1, int(letters.sum()))
    return [float(n), (total - int(letters[0])) / max(1, n), len(set(found)) / max(1, n),
            sum(map(bytes.__eq__, found[1:], found)) / max(1, n),
            sum(len(w) == 1 and not w.isalnum() for w in found) / max(1, n),
            n / (1 + text.count("\n")), *(letters / total).tolist()]


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of every row."""
    bound_batches(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(x.as_py() or "") for x in batch.column(1)], float)
            rows = rows.reshape(-1, len(STATISTICS))
            yield pa.record_batch([batch.column(0), *map(pa.array, rows.T)],
                                  names=["doc_id", *STATISTICS])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, ", ".join([f"doc_id {kind}", *[f"{s} double" for s in STATISTICS]]))


@dataclass(frozen=True)
class Rule:
    """A conjunction: each part is (statistic, whether it exceeds, threshold)."""

    parts: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(Column.__and__, [F.col(name) > at if above else F.col(name) <= at
                                       for name, above, at in self.parts])

    def simplified(self) -> Rule:
        """The same condition with one threshold for each statistic and direction."""
        tightest: dict[tuple[str, bool], float] = {}
        for name, above, at in self.parts:
            old = tightest.get((name, above), at)
            tightest[name, above] = max(old, at) if above else min(old, at)
        return Rule(tuple(sorted((name, above, at) for (name, above), at in tightest.items())))


def tree_rules(forest, names: tuple[str, ...]) -> list[Rule]:
    """Every path from a root to a node below it, of all trees of a fitted forest."""
    found: set[Rule] = set()

    def walk(node, parts: tuple) -> None:
        if parts:
            found.add(Rule(parts).simplified())
        if node.subtreeDepth() > 0:
            name, at = names[node.split().featureIndex()], float(node.split().threshold())
            walk(node.leftChild(), (*parts, (name, False, at)))
            walk(node.rightChild(), (*parts, (name, True, at)))

    for tree in forest.trees:
        walk(tree._java_obj.rootNode(), ())
    return sorted(found, key=lambda r: r.parts)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002,
              max_rows: int = 20_000, seed: int = 5) -> RuleEnsemble:
    """An ensemble fitted to the columns ``STATISTICS`` and ``label`` (0 or 1).

    At most ``max_rows`` rows are used, chosen by a hash of their values.  With
    one label only, the score is that label's share for every text.
    """
    chosen = (labelled.select(*STATISTICS, F.col("label").cast("double").alias("label"))
              .where("label is not null").orderBy(F.xxhash64(F.lit(seed), *STATISTICS), "label")
              .limit(max_rows).repartition(4, *STATISTICS[:2]).checkpoint())
    rows, positive = chosen.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not rows or positive in (0, rows):
        share = ((positive or 0) + 1) / (rows + 2)
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    points = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(chosen)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed,
                                    minInstancesPerNode=5).fit(points.select("features", "label"))
    rules = tree_rules(forest, STATISTICS)
    if not rules:
        share = positive / rows
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    fires = chosen.select("label", *[r.column().cast("double").alias(f"r{k}")
                                     for k, r in enumerate(rules)])
    fires = VectorAssembler(inputCols=fires.columns[1:], outputCol="features").transform(fires)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60,
                               standardization=False).fit(fires.select("features", "label"))
    kept = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w]
    return RuleEnsemble(float(lasso.intercept), tuple(kept))


def score_documents(documents: DataFrame, labels: DataFrame, training: Column,
                    threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every row of ``documents``.

    ``labels`` has ``doc_id`` and ``label``; those for which ``training`` (a
    condition on ``doc_id``) holds fit the rules.  NULL and empty texts are
    scored like any other, all their statistics being 0.  Repeated rows each
    get a row; of repeated labels, the largest counts.
    """
    rows = text_statistics(documents).checkpoint()
    known = labels.where(training).groupBy("doc_id").agg(F.max("label").alias("label"))
    model = fit_rules(rows.join(known, "doc_id"))
    return (rows.select("doc_id", model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
