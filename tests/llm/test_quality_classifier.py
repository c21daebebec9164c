"""The quality classifier on texts it has not seen, and on odd documents."""

import random

import numpy as np

from galley.llm import quality_classifier
from tests.llm import odd_documents


def made_up_documents(count, good_share=0.7):
    """Made-up prose, and junk that is full of symbols."""
    rnd, rows = random.Random(4), []
    for n in range(count):
        words = [rnd.choice("lorem ipsum dolor sit amet magna aliqua tempor".split()) for _ in range(rnd.randint(20, 90))]
        good = rnd.random() < good_share
        rows.append((n, " ".join(words) + "." if good else "## ".join(words).upper(), int(good)))
    return rows


def test_good_text_is_told_from_junk_by_trusted_examples_alone(spark):
    docs = spark.createDataFrame(made_up_documents(2000), "doc_id bigint, text string, quality int")
    trusted = docs.where("quality = 1 and doc_id < 600").select("doc_id", "quality")
    model = quality_classifier.train(docs.drop("quality"), trusted)
    assert abs(model.prior - 0.7) < 0.1
    scored = quality_classifier.score_documents(docs.where("doc_id >= 600"), model, ["quality"]).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in scored]) > 0.97
    odd = quality_classifier.score_documents(odd_documents.table(spark), model, ["doc_id", "score"]).collect()
    assert len(odd) == len(odd_documents.rows()) and all(0 <= r.score <= 1 for r in odd)


def test_without_trusted_texts_every_score_is_even(spark):
    docs = odd_documents.table(spark)
    model = quality_classifier.train(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert model is None
    assert {r.score for r in quality_classifier.score_documents(docs, model, ["doc_id"]).collect()} == {0.5}
