"""A learned quality score: a sparse ensemble of rules over text statistics.

Shallow trees propose rules (each path from a root is a conjunction of
thresholds), a lasso logistic regression weighs them and drops most, and what
is left is compiled into one column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.common import columns_of, computed_once, count_chars, split_words, staged
from farebox.llm.quality_rules import STOP_WORDS, SYMBOLS
from farebox.sources.tables import read_table

FEATURES = [
    "log_words", "mean_word_chars", "symbols_per_word", "marks_per_word", "digit_share", "upper_share",
    "distinct_word_share", "echoed_word_share", "stop_word_share", "words_per_line",
]


def with_statistics(docs: DataFrame, carry: list[Column]) -> DataFrame:
    """The ``carry`` columns as carry_0, carry_1, … and the model's features; NULL text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    own = [c.alias(f"carry_{i}") for i, c in enumerate(carry)]
    rows = docs.select(*own, text.alias("t"), split_words(text).alias("w"))
    words, chars = F.greatest(F.size("w"), F.lit(1)), F.greatest(F.char_length("t"), F.lit(1))
    values = [
        F.log1p(F.size("w")),
        F.char_length(F.array_join("w", "")) / words,
        count_chars(F.col("t"), SYMBOLS) / words,
        count_chars(F.col("t"), "!?") / words,
        count_chars(F.col("t"), "0-9") / chars,
        count_chars(F.col("t"), r"\p{Lu}") / chars,
        F.size(F.array_distinct("w")) / words,
        F.size(F.filter("w", lambda w, i: w == F.get("w", i - 1))) / words,
        F.size(F.filter("w", lambda w: w.isin(STOP_WORDS))) / words,
        words / F.greatest(F.size(F.split("t", "\n")), F.lit(1)),
    ]
    names = [f"carry_{i}" for i in range(len(carry))]
    return computed_once(rows, names, {f: v.cast("double") for v, f in zip(values, FEATURES)})


Rule = tuple[tuple[str, str, float], ...]


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctions; ``score`` gives the probability of good quality."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def holds(rule: Rule) -> Column:
    return reduce(
        Column.__and__, [F.col(f) <= t if op == "<=" else F.col(f) > t for f, op, t in rule]
    )


def tree_rules(description: str) -> list[Rule]:
    """Every path prefix of a tree, read from Spark's text form of the model."""
    found, path = [], []
    for line in description.splitlines():
        if m := re.match(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, (FEATURES[int(m[2])], m[3], float(m[4]))))
            found.append(tuple(sorted({p[1] for p in path})))
    return found


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Features and label of about ``max_rows`` labelled documents, picked by a hash of their id.

    ``labels`` holds doc_id and a 0/1 label; an id labelled twice counts as 0
    if any of its labels is 0. The ids are few by construction, so they are
    broadcast and the corpus is scanned without a shuffle.
    """
    each = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
    n = each.count()
    if n > max_rows:
        each = each.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.floor(1e6 * max_rows / n))
    each = each.withColumnRenamed("doc_id", "labelled_id")
    joined = docs.select("doc_id", "text").join(F.broadcast(each), F.col("doc_id") == F.col("labelled_id"))
    return with_statistics(joined, [F.col("label").cast("double")]).withColumnRenamed("carry_0", "label")


def fit_rules(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit a rule ensemble to the features and label of ``sample``.

    With one class only, or no rows at all, the model is a constant: the
    smoothed share of label 1.
    """
    n, good = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    prior = (good + 1.0) / (n + 2.0)
    if good in (0.0, float(n)):
        return RuleModel(math.log(prior / (1 - prior)), {})
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample).select(*FEATURES, "features", "label")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.7, seed=seed, maxMemoryInMB=64)
    rules = sorted({r for t in forest.fit(rows).trees for r in tree_rules(t.toDebugString)})
    if not rules:
        return RuleModel(math.log(prior / (1 - prior)), {})
    names = [f"r{i}" for i in range(len(rules))]
    marks = rows.select("label", *[holds(r).cast("double").alias(x) for r, x in zip(rules, names)])
    marks = VectorAssembler(inputCols=names, outputCol="features").transform(marks).select("label", "features").cache()
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60)
    model = lasso.fit(marks)
    marks.unpersist()
    weights = {r: float(w) for r, w in zip(rules, model.coefficients.toArray()) if abs(w) > 1e-6}
    return RuleModel(float(model.intercept), weights)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> RuleModel:
    """Fit on at most about ``max_rows`` labelled documents; see ``labelled_sample``."""
    sample = staged(labelled_sample(docs, labels, max_rows), "quality_sample")
    return fit_rules(sample.coalesce(4))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _training_labels(spark: SparkSession, folder: str) -> DataFrame:
    labels = read_table(spark, folder, "labels")
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))


def keep_good_documents(docs: DataFrame, model: RuleModel, least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``least_score``, columns unchanged."""
    scored = with_statistics(docs, columns_of(docs)).where(model.score() >= least_score)
    return scored.select(*[F.col(f"carry_{i}").alias(c) for i, c in enumerate(docs.columns)])


def train_on_tables(docs: DataFrame, folder: str) -> RuleModel:
    """The quality model for ``docs``, taught by the ``labels`` table of ``folder``."""
    return train(docs, _training_labels(docs.sparkSession, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every row of ``documents``: doc_id, held_out, score, predicted."""
    docs = read_table(spark, folder, "documents")
    model = train_on_tables(docs, folder)
    scored = with_statistics(docs, [F.col("doc_id")]).select(F.col("carry_0").alias("doc_id"), model.score().alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
