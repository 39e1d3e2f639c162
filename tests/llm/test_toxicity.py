import random
from statistics import mean

import numpy as np
import pytest

from cardsieve.llm import jobs
from cardsieve.llm.kneser_ney import ClassModels
from cardsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from cardsieve.operators.frames import create_local_frame
from tests.compare import collect_rows
from tests.llm.corpora import (
    documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
    make_words,
)

# A made-up insult, and a made-up toxic phrase whose two words are harmless on their own.
INSULT, PHRASE = "grumph", "soggy hat"
LABELS_SCHEMA = "doc_id bigint, toxic int"
BIGRAMS_SCHEMA = "context int, unit int, ordinary double, toxic double"


def generate_text_with_expressions(seed: object, *expressions: str) -> str:
    parts = [*make_words(60, seed), *expressions]
    random.Random(str(seed)).shuffle(parts)
    return " ".join(parts)


@pytest.fixture(scope="module")
def model(spark):
    expression_groups = [("soggy", "hat") * 3] * 2 + [
        (INSULT, "soggy", "hat") * 3,
        (PHRASE,) * 3,
    ]
    docs = [
        (n, generate_text_with_expressions(n, *expression_groups[n % 4]))
        for n in range(240)
    ] + [(300, None), (301, INSULT)]
    labels = [(n, n % 4 // 2) for n in range(240)] + [
        (0, 0),
        (300, 1),
        (301, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        documents(spark, docs), create_local_frame(spark, labels, LABELS_SCHEMA)
    )


def test_class_models_are_kneser_ney_distributions_with_pooled_rare_counts(spark):
    rows = [(1, 2, 3.0, 0.0), (1, 3, 0.0, 1.0), (2, 3, 1.0, 1.0), (3, 1, 1.0, 0.0)]
    models = ClassModels(create_local_frame(spark, rows, BIGRAMS_SCHEMA))
    units = np.array([1, 2, 3, 99], np.int32)
    # Unit 2 has a continuation count of 1 out of 4 distinct bigrams, and 3 units are discounted.
    unigram_prob = (1 - 0.75) / 4 + 3 * 0.75 / 4 * (1 / 5)
    conditional_probs = models.probabilities(np.full(4, 1, np.int32), units)
    assert conditional_probs[:, 1].tolist() == pytest.approx(
        [(3 - 1) / 4 + 2 / 4 * unigram_prob] * 2
    )
    for context in units:
        assert models.probabilities(np.full(4, context), units).sum(
            axis=1
        ) == pytest.approx([1, 1])


def test_fitted_probabilities_sum_to_one_for_each_class(model):
    units = np.append(model.models.units.to_numpy(), np.int32(12345))
    for context in units[-3:]:
        sums = model.models.probabilities(np.full(len(units), context), units).sum(
            axis=1
        )
        assert sums == pytest.approx([1, 1])


def test_detects_toxic_words_and_phrases_in_edge_case_documents(spark, model):
    non_toxic_texts = [
        None,
        "",
        "?!",
        "世界",
        generate_text_with_expressions("a", "soggy", "hat"),
        make_text(300_000, "long"),
    ]
    toxic_texts = [
        generate_text_with_expressions("b", INSULT, INSULT).upper(),
        generate_text_with_expressions("c", PHRASE, PHRASE, PHRASE),
    ]
    toxic_texts.append(
        make_text(50_000, "calm") + f" {INSULT} {make_text(3, 'end')}" * 20_000
    )
    rows = [
        *((0, text) for text in non_toxic_texts),
        *((1, text) for text in toxic_texts),
        *[(None, "")] * 2,
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score", "predicted"), model
    )
    scored_rows = scored_df.drop("text").collect()
    assert [row.predicted for row in scored_rows] == [doc_id or 0 for doc_id, _ in rows]
    assert all(0 <= row.score <= 1 and row["_key"] == "_key" for row in scored_rows)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs = documents(
        spark,
        [
            (1, generate_text_with_expressions(1, INSULT)),
            (2, generate_text_with_expressions(2)),
        ],
    )
    fitted_model = fit_toxicity_model(
        docs, create_local_frame(spark, labels, LABELS_SCHEMA)
    )
    assert (
        collect_rows(score_toxicity(docs, fitted_model), "log_ratio", "predicted")
        == [(0.0, 0)] * 2
    )
    assert score_toxicity(documents(spark, []), fitted_model).collect() == []


@pytest.mark.parametrize(
    ("sample", "lowest_recall"), [("small_data", 0.8), ("large_data", 0.9)]
)
def test_holdout_recall_and_false_positive_rate_meet_thresholds(
    spark, request, sample, lowest_recall
):
    data_dir = request.getfixturevalue(sample)
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    scored_rows = jobs.toxicity_scores(spark, data_dir).collect()
    holdout_results = [
        (labels[r.doc_id], r.predicted)
        for r in scored_rows
        if r.held_out and r.doc_id in labels
    ]
    assert len(scored_rows) == len(read_sample_rows(data_dir))
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    assert (
        mean(predicted for toxic, predicted in holdout_results if toxic) > lowest_recall
    )
    assert mean(predicted for toxic, predicted in holdout_results if not toxic) < 0.03
