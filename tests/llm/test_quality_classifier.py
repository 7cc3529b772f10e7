"""Quality scores: held-out accuracy, features of odd texts and the training step."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.quality_classifier import (QualityModel, descend, document_quality, feature_rows, fit_quality,
                                             quality_of, score_quality)

ODD_TEXTS = [None, "", " \n\t ", "x", "é", "same text", "same text", "long " * 50_000, "y" * 200_000]


def made_up_text(rng, bad):
    """Syllables made up for the test; bad texts carry marks or say each word twice."""
    words = ["".join(rng.choices(["ta", "re", "no", "li", "mu"], k=rng.randint(1, 3))) for _ in range(60)]
    if bad == 1:
        words = [w + "%%" for w in words]
    if bad == 2:
        words = [w for w in words for _ in range(2)]
    return " ".join(words)


def test_scores_tell_held_out_texts_apart(spark):
    rng = random.Random(1)
    kinds = [rng.choice([0, 0, 0, 1, 2]) for _ in range(1200)]
    docs = spark.createDataFrame([(i, made_up_text(rng, k), 7) for i, k in enumerate(kinds)],
                                 "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, int(k == 0)) for i, k in enumerate(kinds[:900])] + [(None, 1), (3000, 0)],
                                   "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = dict(score_quality(docs, model).collect())
    assert len(scores) == len(kinds)
    assert sum((scores[i] >= 0.5) == (kinds[i] == 0) for i in range(900, 1200)) >= 295
    odd = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    odd_scores = dict(score_quality(odd.union(odd.limit(1)), model).collect())
    assert len(odd_scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in odd_scores.values())
    assert odd_scores[0] == odd_scores[1] == odd_scores[2] and odd_scores[5] == odd_scores[6]
    assert score_quality(docs.limit(0), model).count() == 0


def test_without_labels_scores_are_one_half(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert [s for _, s in score_quality(docs, model).collect()] == [0.5, 0.5]


def test_a_text_scores_alike_beside_any_other():
    rng = random.Random(2)
    model = QualityModel.untrained()
    model.layer = np.random.default_rng(3).normal(size=model.layer.shape)
    texts = [(t or "").encode() for t in ODD_TEXTS[:7]] + [made_up_text(rng, k).encode() for k in range(3)]
    assert quality_of(texts, model).tolist() == [quality_of([t], model)[0] for t in texts]
    mean = np.concatenate([model.vectors[f[b[-2]:b[-1]]] for f, b in feature_rows(texts)]).mean(axis=0)
    scores = np.exp(model.layer @ mean)
    assert abs(scores[1] / scores.sum() - quality_of(texts, model)[-1]) < 1e-5


def test_parts_stay_inside_words():
    counts = [np.diff(b).tolist() for _, b in feature_rows([b"ab cde", None, b"f"])]
    # " ab", "ab ", " cd", "cde", "de "; " ab ", " cde", "cde "; " cde "; words; pairs
    assert counts == [[5, 0, 1], [3, 0, 0], [1, 0, 0], [2, 0, 1], [1, 0, 0]]


def test_steps_lower_the_loss():
    model, texts = QualityModel.untrained(), [b"plain words here", b"buy%% now%%"]
    for _ in range(200):
        moved = descend(model, texts, [1, 0], 1.0)
    good, bad = quality_of(texts, model)
    assert good > 0.9 and bad < 0.1 and 0 < moved.sum() < 200


def test_whole_table_with_its_labels(spark, small_folder):
    rows = document_quality(spark, small_folder)
    assert rows.columns == ["doc_id", "held_out", "score", "predicted"]
    assert rows.count() == spark.read.parquet(f"{small_folder}/documents.parquet").count()
    assert rows.where(F.col("predicted") != (F.col("score") >= 0.7).cast("int")).count() == 0
