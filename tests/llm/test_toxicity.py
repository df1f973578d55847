import random
from itertools import product

import numpy as np
import pytest

from arpent.llm.kneser_ney import fit_kneser_ney
from arpent.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from arpent.sources.tables import create_local_table
from tests.llm.support import (
    assert_columns_preserved,
    make_documents_df,
    random_words,
    with_clashing_columns,
)
from tests.support import as_if_huge, assert_same_rows

# Nonsense placeholders for abusive words.
INSULTS = ["grobble", "snarf", "zounderkite"]
# Counts of (previous, symbol) bigrams in two classes. Symbol 3 is never observed.
COUNTS = {
    (0, 1): (4, 0),
    (0, 2): (1, 2),
    (1, 2): (3, 1),
    (2, 0): (0, 5),
    (2, 2): (2, 0),
}


def make_labels_df(spark, rows):
    return create_local_table(spark, {"doc_id": "bigint", "toxic": "int"}, list(rows))


def all_probabilities(spark, form):
    columns = dict.fromkeys(["previous", "symbol", "a", "b"], "bigint")
    counts_df = create_local_table(
        spark, columns, [(*bigram, *counts) for bigram, counts in COUNTS.items()]
    )
    model = fit_kneser_ney(
        counts_df, spark.range(4).toDF("symbol"), ["a", "b"], discount=0.75
    )
    bigrams = list(product(range(4), repeat=2))
    if form == "arrays":
        return model.load().probabilities(*np.array(bigrams).T).reshape(4, 4, 2)
    bigrams_df = create_local_table(
        spark, {"previous": "bigint", "symbol": "bigint"}, bigrams * 2
    )
    with as_if_huge(spark):
        assert model.load() is None
        rows = sorted(model.probabilities(bigrams_df).collect())
    return np.reshape([row.probabilities for row in rows], (4, 4, 2))


def reference_probability(previous, symbol, class_index):
    def interpolate(counts, lower_order_prob):
        if not sum(counts):
            return lower_order_prob
        return (
            max(counts[symbol] - 0.75, 0)
            + 0.75 * sum(map(bool, counts)) * lower_order_prob
        ) / sum(counts)

    class_counts = {
        bigram: counts[class_index]
        for bigram, counts in COUNTS.items()
        if counts[class_index]
    }
    pooled_prob = interpolate(
        [sum(w == word for _, w in COUNTS) for word in range(4)], 1 / 4
    )
    continuation_prob = interpolate(
        [sum(w == word for _, w in class_counts) for word in range(4)], pooled_prob
    )
    return interpolate(
        [class_counts.get((previous, word), 0) for word in range(4)], continuation_prob
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a corpus in which every fourth document is toxic."""
    rng, texts = random.Random(4), []
    for doc_id in range(400):
        words = random_words(rng, rng.randint(60, 200))
        for _ in range(len(words) // 25 if doc_id % 4 == 0 else 0):
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        texts.append(" ".join(words))
    return make_documents_df(
        spark, [*enumerate(texts), (1, None), (2, ""), (None, "snarf"), (3, texts[3])]
    )


def train(spark, corpus):
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [(None, 1), (5, None), (6, 1)]
    return train_toxicity_model(
        with_clashing_columns(corpus), make_labels_df(spark, labels)
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train(spark, corpus)


@pytest.mark.parametrize("form", ["arrays", "tables"])
def test_probabilities_match_reference_formula_and_sum_to_one(spark, form):
    probabilities = all_probabilities(spark, form)
    for index in product(range(4), range(4), range(2)):
        assert probabilities[index] == pytest.approx(reference_probability(*index))
    assert (probabilities > 0).all()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)


def test_scores_match_when_model_is_too_large_to_load_in_a_task(spark, corpus, model):
    edge_case_df = make_documents_df(
        spark, [(7, "?!"), (8, "Zounderkites ba " * 20_000), *[(9, "ba snarf")] * 200]
    )
    docs = with_clashing_columns(corpus.union(edge_case_df))
    columns = ["doc_id", "text", "log_ratio", "score"]
    expected = score_toxicity(docs, model).select(columns).collect()
    with as_if_huge(spark, max_group_rows=100):
        scored = score_toxicity(docs, train(spark, corpus))
        assert_same_rows(scored.select(columns), expected)
        assert_columns_preserved(scored, "score")
        assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_classifies_unlabelled_documents(corpus, model):
    scored = score_toxicity(corpus.filter("doc_id >= 300"), model).collect()
    assert [row.score >= 0.5 for row in scored] == [
        row.doc_id % 4 == 0 for row in scored
    ]


def test_reloaded_model_produces_same_scores(spark, corpus, model, tmp_path):
    model.write(str(tmp_path))
    reloaded_model = ToxicityModel.read(spark, str(tmp_path))
    assert reloaded_model.curve == model.curve
    assert_same_rows(
        score_toxicity(corpus, reloaded_model), score_toxicity(corpus, model)
    )


def test_handles_edge_case_rows_and_normalises_by_length(spark, model):
    toxic_text = "ba de SNARF, ki lo Grobble! mu ra "
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, toxic_text * 10),
        (4, toxic_text * 10),
        (4, toxic_text * 100_000),
    ]
    scored = score_toxicity(
        with_clashing_columns(make_documents_df(spark, rows)), model
    )
    assert_columns_preserved(scored, "score")
    scores, ratios = zip(*scored.select("score", "log_ratio").collect())
    assert scores == (0, 0, 0, 1, 1, 1)
    assert ratios[:3] == (0, 0, 0)
    assert ratios[3] == ratios[4] == pytest.approx(ratios[5], rel=0.05)


def test_handles_empty_input_and_single_class_labels(spark, corpus):
    empty_df = make_documents_df(spark, [])
    for docs, labels in ((empty_df, []), (corpus, [(n, 0) for n in range(20)])):
        model = train_toxicity_model(docs, make_labels_df(spark, labels))
        assert {row.score for row in score_toxicity(corpus, model).collect()} == {0}
    assert score_toxicity(empty_df, model).collect() == []
