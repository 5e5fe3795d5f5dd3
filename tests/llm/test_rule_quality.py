"""Rules learnt from labelled texts hold on others, and the compiled expression equals the rules."""

import math
import random

import pytest
from pyspark.sql import functions as F

from invented import prose
from propensia.llm.rule_quality import STATISTICS, fit_rule_model, score_quality, text_statistics


def invented_text(seed: int) -> tuple[str, int]:
    """Prose or one of three kinds of junk, made up for the test, and whether it is prose."""
    rng = random.Random(seed)
    text = prose(seed, rng.randint(8, 300))
    kind = rng.randrange(6)
    junk = {0: text.upper() + "!!", 1: text.replace(" ", "$$ "), 2: " ".join([text.split()[0]] * 40)}
    return junk.get(kind, text), int(kind not in junk)


def labelled_statistics(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return text_statistics(docs).join(docs, "doc_id")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, *invented_text(i)) for i in range(300)] + [(300, "unlabelled", None), (301, "other", 7)]
    return fit_rule_model(labelled_statistics(spark, rows), trees=10)


def test_held_out_texts(docs_of, model):
    texts, labels = zip(*(invented_text(i) for i in range(1000, 1200)))
    got = {r["doc_id"]: r["score"] for r in score_quality(docs_of(texts), model).collect()}
    assert sum((got[i] >= 0.7) == label for i, label in enumerate(labels)) >= 194


def test_expression_equals_rules(docs_of, odd_texts, model):
    docs = docs_of(odd_texts)
    stats = {r["doc_id"]: r["stats"] for r in text_statistics(docs).collect()}
    for row in score_quality(docs, model).collect():
        own = {name: stats[row["doc_id"]][name] for name in STATISTICS}
        odds = model.intercept + sum(w for rule, w in model.rules
                                     if all(own[name] > bound if above else own[name] <= bound for name, above, bound in rule.bounds))
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-odds)))
    assert 0 < len(model.rules) < 200


def test_without_labels_of_both_classes(spark, docs_of):
    rows = labelled_statistics(spark, [(1, "good", 1), (2, None, 1), (3, "", 1)])
    docs = docs_of(["x", None])
    assert [r["score"] for r in score_quality(docs, fit_rule_model(rows)).collect()] == pytest.approx([0.8, 0.8])
    assert {r["score"] for r in score_quality(docs, fit_rule_model(rows.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), fit_rule_model(rows)).agg(F.count("*")).first()[0] == 0
