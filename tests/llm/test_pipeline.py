import pytest

import corpus_pipeline
from cardsieve.llm.pieces import decode_pieces
from cardsieve.operators.frames import create_local_frame
from cardsieve.workspace import materialise_as_parquet
from tests.compare import collect_values
from tests.llm.corpora import documents, make_text, with_conflicting_columns

BENCHMARK_ITEM = make_text(25, "item")


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark = create_local_frame(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, data_dir):
    long_text = make_text(30_000, "long")
    texts = {n: make_text(50, n) for n in range(10)} | {None: make_text(50, "no id")}
    texts |= {
        10: None,
        11: "12 34",
        12: "Привет мир",
        13: texts[0],
        14: long_text,
        15: f"{long_text} kalo",
    }
    texts |= {16: f"{make_text(40, 16)} {BENCHMARK_ITEM}"}
    rows = [
        (n, text, None if n == 12 else "xx")
        for n, text in [*texts.items(), (1, texts[1])]
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, "lang string"), "score", "kept", "matches"
    )

    *filters, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [{10, 11, 12}, {0}, {15}, {16}], strict=True
    ):
        filtered_df = materialise_as_parquet(stage(spark, docs, data_dir), name)
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        assert filtered_df.dtypes == docs.dtypes
        assert set(collect_values(filtered_df, "doc_id")) == set(texts)
        docs = filtered_df
    decoded_df = decode_pieces(encode(spark, docs, data_dir).filter("rank = 1")).select(
        "doc_id", "text"
    )
    actual = decoded_df.collect()
    assert len(actual) == len(texts) and dict(actual) == texts


def test_pipeline_handles_empty_corpus(spark, data_dir):
    documents(spark, [], "lang string").write.parquet(f"{data_dir}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert (encoded_df.columns[0], encoded_df.count()) == ("doc_id", 0)
