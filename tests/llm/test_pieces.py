from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardsieve.llm import jobs
from cardsieve.llm.arrays import to_code_points
from cardsieve.llm.lattice import Lattice, PieceTrie
from cardsieve.llm.pieces import DEFAULT_MODEL, PieceCodec, decode_pieces, encode_n_best
from cardsieve.operators.frames import create_local_frame
from tests.compare import collect_values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    read_sample_rows,
    get_tokenizer_path,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(get_tokenizer_path(DEFAULT_MODEL)).read_bytes())


def enumerate_segmentations(
    processor: SentencePieceProcessor, normalised_text: str
) -> Iterator[list[int]]:
    """Yield all segmentations of the text, using the unknown ID for out-of-vocabulary characters."""
    if not normalised_text:
        yield []
    for size in range(1, len(normalised_text) + 1):
        piece_id = processor.piece_to_id(normalised_text[:size])
        if piece_id != processor.unk_id() or size == 1:
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(processor, normalised_text[size:])
            )


@pytest.mark.parametrize("copies", [1, 20])
def test_lattice_returns_paths_in_score_order(copies):
    trie = PieceTrie(
        {"a": 1, "b": 2, "ab": 3, "ba": 4}, np.array([-9, -1, -2, -2.5, -1.25]), 0
    )
    lattice = Lattice(trie, to_code_points("abac" * copies), np.array([3, 1] * copies))
    assert lattice.totals.tolist() == [-2.25, -9] * copies
    assert lattice.gaps.tolist() == [1.25, np.inf] * copies
    assert lattice.best_path()[0].tolist() == [1, 4, 0] * copies
    assert lattice.best_paths(0, 3, 5) == [
        (0.0, [1, 4], [0, 1]),
        (1.25, [3, 1], [0, 2]),
        (1.75, [1, 2, 1], [0, 1, 2]),
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("tehan é.\n①", max_size=12), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_n_best_segmentations_match_brute_force_search(library, codec, texts, n_best):
    actual = codec.segment(pa.array(texts), n_best).to_pylist()
    for row_idx, text in enumerate(texts):
        best_paths = [path for path in actual if path["row"] == row_idx]
        all_paths = enumerate_segmentations(library, library.normalize(text))
        scores = sorted(
            (codec.trie.scores[ids].sum() for ids in all_paths), reverse=True
        )
        assert [path["score"] for path in best_paths] == scores[:n_best]
        assert len({tuple(path["ids"]) for path in best_paths}) == len(best_paths)
        assert all(
            path["round_trip"] and library.decode(path["ids"]) == text
            for path in best_paths
        )


def test_unigram_scores_match_sentencepiece_n_best(library, codec):
    pytest.importorskip("google.protobuf")
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    # SentencePiece only supports n-best search for unigram models, so relabel this model as one.
    model = ModelProto.FromString(library.serialized_model_proto())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, codec.trie.scores):
        piece.score = score if piece.type == piece.NORMAL else 0.0
    unigram = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [f"The {make_text(15, n)}, and so on." for n in range(50)]
    actual = PieceCodec(model.SerializeToString()).segment(pa.array(texts), 6)
    paths = (ids for text in texts for ids in unigram.nbest_encode_as_ids(text, 6))
    expected = [codec.trie.scores[ids].sum() for ids in paths]
    assert actual["score"].to_pylist() == pytest.approx(expected, abs=1e-3)


def test_edge_case_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41>",
        "a" * 200_000,
        " " * 300,
        make_text(100_000, "long"),
    ]
    docs = documents(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    encoded_df = encode_n_best(with_conflicting_columns(docs, "ids", "rank"), n_best=2)
    actual = decode_pieces(encoded_df).drop("ids").collect()
    assert [row.doc_id for row in actual if row.rank == 1] == [
        *range(len(texts)),
        None,
        None,
    ]
    assert [row.doc_id for row in actual if row.rank == 2] == [
        *range(2, len(texts)),
        None,
        None,
    ]
    for row in actual:
        assert row.round_trip
        assert row.text == ("twice" if row.doc_id is None else texts[row.doc_id] or "")


def test_decodes_null_special_and_invalid_ids(spark, library):
    hello_id = library.piece_to_id("▁Hello")
    lead_byte_id = library.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, hello_id, 2],
        [hello_id, None, 10**6, -1],
        [hello_id, lead_byte_id],
    ]
    ids_df = create_local_frame(spark, enumerate(id_lists), "n int, ids array<int>")
    expected = ["", "", "Hello", "Hello ⁇  ⁇  ⁇ ", "Hello�"]
    assert (
        collect_values(
            decode_pieces(with_conflicting_columns(ids_df, "text")), "text", "n"
        )
        == expected
    )


def test_empty_input_has_no_segmentations(spark):
    assert decode_pieces(encode_n_best(documents(spark, []))).collect() == []


def test_sample_corpus_round_trips_and_scores_at_least_as_high_as_sentencepiece(
    spark, tiny_data, library, codec
):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(tiny_data)}
    actual = jobs.piece_segmentations(spark, tiny_data).toArrow().to_pylist()
    assert sorted(row["doc_id"] for row in actual if row["rank"] == 1) == sorted(texts)
    for row in actual:
        text = texts[row["doc_id"]]
        assert library.decode(row["ids"]) == text
        if row["rank"] == 1:
            scores = codec.trie.scores
            assert scores[row["ids"]].sum() >= scores[library.encode(text)].sum()
