"""Text quality from a sparse ensemble of readable rules.

Shallow trees are grown over statistics of labelled texts.  Every path from a root to one of
its nodes is a rule: a conjunction of bounds such as ``upper > 0.3 and words > 12``.  A
logistic regression with an L1 penalty then weighs all rules and drops most of them.  What is left
becomes one Spark column expression, so scoring a text needs neither a model nor Python.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.language import fold
from propensia.session import Scratch

TREES = 40
DEPTH = 4
PENALTY = 0.0005            # of the L1 term; a larger one keeps fewer rules
SEED = 11
ROWS_OF_TASK = 10_000       # rows of statistics


def _only(text: Column, unwanted: str) -> Column:
    """How many characters are left without those of a class."""
    return F.length(F.regexp_replace(text, f"[{unwanted}]+", "")).cast("double")


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, stats``: the statistics of each whole text; a null text counts as empty."""
    t = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.struct(
        F.length(t).cast("double").alias("chars"), _only(t, r"^\p{Lu}").alias("upper"),
        _only(t, r"^\p{L}").alias("letters"), _only(t, r"\p{L}\p{M}\p{N}\s").alias("marks"),
        _only(t, r"^\p{N}").alias("digits"), _only(t, r"^\n").alias("breaks"),
        F.filter(F.split(t, r"\s+"), lambda w: w != "").alias("words")).alias("stats"))
    s = {name: F.col(f"stats.{name}") for name in ("chars", "upper", "letters", "marks", "digits", "breaks", "words")}
    words, distinct = F.size(s["words"]).cast("double"), F.size(F.array_distinct(s["words"])).cast("double")
    return counted.select("doc_id", F.struct(
        s["chars"].alias("chars"), words.alias("words"),
        _share(s["upper"], s["letters"]).alias("upper"), _share(s["marks"], s["chars"]).alias("marks"),
        _share(s["marks"], words).alias("marks_per_word"), _share(s["digits"], s["chars"]).alias("digits"),
        _share(s["letters"], words).alias("word_length"), _share(s["breaks"], words).alias("breaks"),
        # Longer texts repeat more words, by about a root of their length.
        _share(distinct, words).alias("distinct"), _share(distinct, F.pow(words, F.lit(0.8))).alias("variety")).alias("stats"))


STATISTICS = ["chars", "words", "upper", "marks", "marks_per_word", "digits", "word_length", "breaks", "distinct", "variety"]


@dataclass(frozen=True)
class Rule:
    """Bounds on statistics, ``(statistic, whether above, bound)``, that a text must all meet."""

    bounds: tuple[tuple[str, bool, float], ...]

    def column(self, values: Mapping[str, Column]) -> Column:
        met = F.lit(True)
        for name, above, bound in self.bounds:
            met = met & (values[name] > bound if above else values[name] <= bound)
        return met


def _tightest(bounds: list[tuple[str, bool, float]]) -> Rule:
    """The rule with one bound for each statistic and side, the one that implies the others."""
    kept: dict[tuple[str, bool], float] = {}
    for name, above, bound in bounds:
        old = kept.get((name, above), bound)
        kept[name, above] = max(old, bound) if above else min(old, bound)
    return Rule(tuple((*side, bound) for side, bound in sorted(kept.items())))


def tree_rules(forest) -> list[Rule]:
    """The distinct rules of all paths of a fitted forest over ``STATISTICS``, inner nodes included."""
    rules: dict[Rule, None] = {}

    def walk(node, bounds):
        if bounds:
            rules[_tightest(bounds)] = None
        if node.subtreeDepth():
            split = node.split()
            name, bound = STATISTICS[split.featureIndex()], split.threshold()
            walk(node.leftChild(), [*bounds, (name, False, bound)])
            walk(node.rightChild(), [*bounds, (name, True, bound)])

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), [])
    return list(rules)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and an intercept on the log-odds scale."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self, stats: str = "stats") -> Column:
        """The chance of a good text, as an expression over the statistics."""
        values = {name: F.col(f"{stats}.{name}") for name in STATISTICS}
        odds = F.lit(self.intercept)
        for rule, weight in self.rules:
            odds = odds + F.when(rule.column(values), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rule_model(labelled: DataFrame, label: str = "quality", trees: int = TREES, depth: int = DEPTH,
                   penalty: float = PENALTY) -> RuleModel:
    """Learn from all rows of ``stats`` and a 0/1 ``label``; rows with another label are left out.

    Both fits run distributed over a written table of the labelled statistics.  Where the labels don't hold both classes there are no rules, and every text
    gets the share of good ones, counted with one more text of each class: 0.5 without labels.
    """
    spark = labelled.sparkSession
    known = labelled.where(F.col(label).isin(0, 1)).select("stats.*", F.col(label).cast("double").alias("_label"))
    scratch = Scratch(spark, "quality")
    known = scratch.keep(known)
    n, good = known.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel((), _log_odds((good + 1) / (n + 2)))
    # The fits read these short rows many times; a task for each file would cost more than its rows.
    known = scratch.keep(known.repartition(1 + n // ROWS_OF_TASK))
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(known)
    forest = RandomForestClassifier(labelCol="_label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5",
                                    minInstancesPerNode=5, seed=SEED).fit(vectors)
    rules = tree_rules(forest)
    if not rules:
        return RuleModel((), _log_odds(good / n))
    values = {name: F.col(name) for name in STATISTICS}
    met = scratch.keep(known.select("_label", F.array(*[r.column(values).cast("double") for r in rules]).alias("_met")))
    lasso = LogisticRegression(labelCol="_label", elasticNetParam=1.0, regParam=penalty, standardization=False,
                               maxIter=50).fit(met.select("_label", array_to_vector("_met").alias("features")))
    return RuleModel(tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients) if w), float(lasso.intercept))


def _log_odds(share: float) -> float:
    return math.log(share / (1 - share))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """One row per document: ``doc_id, score``, from the whole text alone.

    Null and empty texts are scored by their statistics, which are all 0.
    """
    return text_statistics(docs).select("doc_id", model.score().alias("score"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score of every document, learnt from three quarters of the labelled ones; the rest are held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "quality")
    held_out = fold("doc_id", 4) == 2
    # Written once, for the fit and the scores; a row is far shorter than its text.
    stats = Scratch(spark, "quality").keep(text_statistics(docs))
    model = fit_rule_model(stats.join(labels.where(~held_out), "doc_id"))
    return stats.select("doc_id", held_out.alias("held_out"), model.score().alias("score"),
                        (model.score() >= 0.7).cast("int").alias("predicted"))
