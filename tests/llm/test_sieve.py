import pytest

from cardsieve.llm.corpus import document_key, exclude_documents
from cardsieve.llm.sieve import split_by_bitmap
from tests.compare import collect_rows
from tests.llm.corpora import documents, with_conflicting_columns


@pytest.mark.parametrize("count, most_mistakes", [(10_000, 0.04), (1, 0.3)])
def test_bitmap_has_no_false_negatives_and_few_false_positives(
    spark, count, most_mistakes
):
    docs = spark.range(-50_000, 50_000).toDF("doc_id")
    ids = docs.filter("doc_id % 10 = 0").selectExpr("CAST(doc_id AS int)")
    unmatched_ids, candidate_ids = (
        df.toArrow()["doc_id"].to_numpy() for df in split_by_bitmap(docs, ids, count)
    )
    assert sorted([*unmatched_ids, *candidate_ids]) == list(range(-50_000, 50_000))
    assert (unmatched_ids % 10 != 0).all()
    assert (candidate_ids % 10 != 0).sum() < most_mistakes * 90_000


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_excludes_same_edge_case_rows_regardless_of_broadcast_threshold(
    spark, broadcast_rows
):
    retained_rows = [
        (None, "stays"),
        (1, "stays"),
        (2, None),
        (3, "twice"),
        (3, "twice"),
    ]
    excluded_rows = [(None, "goes"), (1, "goes"), (4, None), (5, "twice"), (5, "twice")]
    docs = with_conflicting_columns(
        documents(spark, retained_rows + excluded_rows), "_page", "_bits"
    )
    keys = documents(spark, [*excluded_rows, (6, "absent")]).select(document_key())
    filtered_df = exclude_documents(docs, keys, broadcast_rows)
    assert filtered_df.columns == docs.columns
    assert collect_rows(filtered_df, "doc_id", "text") == retained_rows
    assert exclude_documents(docs.limit(0), keys, broadcast_rows).collect() == []
    assert exclude_documents(docs, keys.limit(0), broadcast_rows).count() == 10
