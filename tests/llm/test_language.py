import math
import zlib
from collections import Counter
from statistics import mean

import pyarrow as pa
import pytest

from cardsieve.llm import jobs
from cardsieve.llm.language import (
    fit_language_model,
    identify_language,
    keep_identified,
)
from tests.compare import collect_rows
from tests.llm.corpora import (
    documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)

# Syllables for two synthetic languages.
SOFT = ("la", "mé", "no", "si", "ou")
HARD = ("kr", "zt", "pf", "ü", "no")
TRAINING_TEXTS = {"hard": make_text(150, 1, HARD), "soft": make_text(300, 2, SOFT)}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, text, language) for n, (language, text) in enumerate(TRAINING_TEXTS.items())
    ]
    rows += [rows[0], (7, None, "soft"), (8, "qqq qqq", None)]
    return fit_language_model(documents(spark, rows, "lang string"))


def features(word: str, ngram_size: int) -> list[str]:
    padded = f" {word} " if ngram_size > 1 else word
    return (
        [padded[n : n + ngram_size] for n in range(len(padded) - ngram_size + 1)]
        if ngram_size
        else [word]
    )


def reference_word_scores(word: str) -> list[float]:
    for ngram_size in (0, 5, 4, 3, 2, 1):
        freq_tables = [
            Counter(
                feature
                for token in text.split()
                for feature in features(token, ngram_size)
            )
            for text in TRAINING_TEXTS.values()
        ]
        floor = 0.1 / max(table.total() for table in freq_tables)
        if known_features := [
            f
            for f in features(word, ngram_size)
            if any(f in table for table in freq_tables)
        ]:
            return [
                mean(
                    math.log((table[f] / table.total() or floor) / floor)
                    for f in known_features
                )
                for table in freq_tables
            ]
    return [0.0, 0.0]


def test_word_scores_back_off_to_shorter_ngrams(model):
    words = [
        *TRAINING_TEXTS["soft"].split()[:3],
        "nono",
        "lalalalalala",
        "qkrztq",
        "qlaq",
        "qüq",
        "qqq",
    ]
    scores = model.word_evidence(pa.array(words))
    for word, actual in zip(words, scores.T):
        assert actual.tolist() == pytest.approx(reference_word_scores(word), rel=1e-5)


def test_edge_case_texts_have_defined_predictions(spark, model):
    mixed_language_text = make_text(1000, 3, HARD) + " " + make_text(400_000, 4, SOFT)
    texts = [
        None,
        "",
        "12 + 34 \u0301",
        "世界",
        make_text(9, 5, SOFT).upper(),
        mixed_language_text,
    ]
    rows = [*enumerate(texts), (None, "krzt pfü"), (None, "krzt pfü")]
    predictions_df = identify_language(
        with_conflicting_columns(documents(spark, rows), "score"), model
    )
    actual = collect_rows(predictions_df, "doc_id", "lang_pred", "score")
    assert [
        language for _, language, _ in actual
    ] == "hard hard und und und hard soft soft".split()
    assert [round(score) for *_, score in actual] == [1, 1, 0, 0, 0, 0, 1, 1]
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "a.b",
        "_key",
        "_record",
        "score",
        "lang_pred",
    ]


def test_filter_rejects_unknown_and_unselected_languages(spark, model):
    texts = [None, "42", "Привет мир", make_text(9, 6, SOFT), make_text(9, 7, HARD)]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "score")
    assert collect_rows(keep_identified(docs, model), "doc_id", "score") == [
        (3, "score"),
        (4, "score"),
    ]
    assert collect_rows(keep_identified(docs, model, languages=["hard"]), "doc_id") == [
        (4,)
    ]


def test_training_and_prediction_handle_empty_input(spark, model):
    empty_df = documents(spark, [], "lang string")
    docs = documents(spark, [(1, "la"), (2, "7")])
    untrained = fit_language_model(empty_df)
    assert identify_language(empty_df, model).collect() == []
    assert (
        collect_rows(identify_language(docs, untrained), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_rows(keep_identified(docs, untrained), "doc_id") == [(1,)]


def test_identifies_language_of_held_out_documents(spark, small_data):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(small_data)}
    predictions = jobs.document_languages(spark, small_data).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        > 0.98
    )
