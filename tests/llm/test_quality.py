import math
import random

import numpy as np
import pyarrow as pa
import pytest

from arpent.llm.boosting import BoostingTrainer
from arpent.llm.labels import get_consistent_labels
from arpent.llm.quality import (
    FEATURE_NAMES,
    extract_document_features,
    score_quality,
    train_quality_model,
)
from arpent.sources.tables import create_local_table
from tests.llm.support import (
    assert_columns_preserved,
    make_documents_df,
    random_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def make_labels_df(spark, rows):
    return create_local_table(spark, {"doc_id": "bigint", "quality": "int"}, list(rows))


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and training labels, with prose at even IDs and synthetic spam at odd IDs."""
    rng = random.Random(2)
    texts = [
        "BUY NOW!!! " * (5 + n) if n % 2 else random_prose(rng, 3 + n % 7)
        for n in range(120)
    ]
    return make_documents_df(spark, enumerate(texts)), make_labels_df(
        spark, [(n, 1 - n % 2) for n in range(80)]
    )


def test_boosting_learns_feature_interaction_and_matches_reference_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 2] > -0.5)).astype(int)
    model = BoostingTrainer().fit(rows[:2000], labels[:2000])
    scores = model.predict(rows[2000:])
    assert np.mean((scores > 0.5) == labels[2000:]) > 0.95
    for row, score in zip(rows[2000:2020], scores):
        margin = model.base
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_extracts_expected_feature_values():
    rows = extract_document_features(pa.array(["Go go 42.\n\nété #", None, " \n"]))
    actual = dict(zip(FEATURE_NAMES, rows[0]))
    expected = {
        "letter_share": 6 / 16,
        "capital_share": 1 / 16,
        "digit_share": 2 / 16,
        "symbol_share": 1 / 16,
        "distinct_word_share": 4 / 5,
        "stutter_share": 1 / 5,
        "words_per_line": 2.5,
        "finished_line_share": 0.5,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not rows[1:].any()


def test_model_trained_on_capped_sample_classifies_unlabelled_documents(corpus):
    docs, labels = corpus
    model = train_quality_model(docs, labels, max_examples=40)
    assert model.n_examples == 40
    scores = dict(score_quality(docs, model).select("doc_id", "score").collect())
    assert all((scores[n] >= 0.7) == (n % 2 == 0) for n in range(80, 120))
    retrained_model = train_quality_model(
        docs.repartition(5), labels.repartition(2), max_examples=40
    )
    np.testing.assert_array_equal(retrained_model.leaf, model.leaf)


def test_handles_edge_case_rows(spark, corpus):
    long_text = random_prose(random.Random(0), 30_000)
    edge_case_df = make_documents_df(
        spark, [(0, None), (1, ""), (None, "Same."), (2, "Same."), (2, long_text)]
    )
    model = train_quality_model(
        with_clashing_columns(corpus[0].union(edge_case_df)), corpus[1]
    )
    scored = score_quality(with_clashing_columns(edge_case_df), model)
    assert_columns_preserved(scored, "score")
    scores = [row.score for row in scored.select("score").collect()]
    assert scores[0] == scores[1] and scores[2] == scores[3]
    assert len(scores) == 5 and all(0 <= score <= 1 for score in scores)


def test_ignores_null_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (1, None), (2, 0), (2, 1), (None, 1), (3, 7), (4, 0)]
    assert_same_rows(
        get_consistent_labels(make_labels_df(spark, rows), "quality"), [(1, 1), (4, 0)]
    )


def test_handles_empty_input(spark, corpus):
    model = train_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_quality(corpus[0], model).first().score == 0.5
    assert score_quality(make_documents_df(spark, []), model).collect() == []
