import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cardsieve.llm import jobs
from cardsieve.llm.byte_bpe import TokenEncoder
from cardsieve.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from cardsieve.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_text,
    read_sample_rows,
    get_tokenizer_path,
    with_conflicting_columns,
)

WHITESPACE_CHARS = "   \n\r\t\x1c\x85\xa0    　"
TEXT_FRAGMENTS = [*"aZé9.'世ß😀", *WHITESPACE_CHARS, "'s", "'ll", "the"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_bytes()
    return TokenEncoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


def encode_without_special_tokens(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_frames(*payloads: bytes) -> bytes:
    buffer = io.BytesIO()
    writer = FrameWriter(buffer)
    for payload in payloads:
        writer.add(payload)
    writer.finish(b"catalogue")
    return buffer.getvalue()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
        max_size=4,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        encode_without_special_tokens(encoders[1], text) for text in texts
    ]


def test_standard_zstd_decoder_reads_concatenated_frames():
    decoder = zstandard.ZstdDecompressor()
    assert (
        decoder.stream_reader(
            encode_frames(b"ab", b"c"), read_across_frames=True
        ).read()
        == b"abc"
    )


def test_corruption_is_detected_and_isolated_to_its_frame():
    # Deliberately corrupt the file: first a frame's payload, then its checksum in the seek table.
    intact = encode_frames(b"first", b"second")
    for offset in (intact.index(b"first"), len(intact) - 9 - 2 * 12 - 1):
        corrupted = bytearray(intact)
        corrupted[offset] ^= 1
        reader = FrameReader(io.BytesIO(corrupted))
        assert (reader.frame(1), reader.catalogue()) == (b"second", b"catalogue")
        with pytest.raises(CorruptFileError):
            reader.frame(0)
    for truncated in (intact[:-1], intact[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(truncated))


def test_edge_case_documents_round_trip_in_order(
    spark, tmp_path, tokenizer, many_tasks
):
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(350_000, "long"),
        *(make_text(30, n) for n in range(40)),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    docs = with_conflicting_columns(documents(spark, rows[::-1]), "ids", "start")
    manifest = write_token_files(
        docs, str(tmp_path), end_id=70_000, tokens_per_file=300
    )
    expected, start = [], 0
    for doc_id, text in rows:
        ids = [*encode_without_special_tokens(tokenizer, text), 70_000]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    actual = read_token_files(spark, str(tmp_path)).toArrow().sort_by("start")
    assert manifest.count() > 8
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected


def test_reads_only_requested_documents(spark, tmp_path, tokenizer):
    path = tmp_path / "with space"
    docs = documents(spark, [(n, make_text(30, n)) for n in range(6)])
    manifest = write_token_files(docs, str(path), end_id=2, tokens_per_file=250)
    first_file, *other_files = (
        path / "tokens" / name for _, name in collect_rows(manifest, "file_no", "name")
    )
    # Deliberately zero the start of the first file's first frame and empty all the other files.
    first_file.write_bytes(bytes(8) + first_file.read_bytes()[8:])
    for file in other_files:
        file.write_bytes(b"")
    tokens_df = read_token_files(spark, str(path), doc_ids=[1, 99])
    assert collect_rows(tokens_df, "doc_id", "ids") == [
        (1, [*encode_without_special_tokens(tokenizer, make_text(30, 1)), 2])
    ]
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(path), doc_ids=[0]).collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(path), end_id=2)


def test_empty_corpus_round_trips_and_orphan_files_are_ignored(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), end_id=2)
    (tmp_path / "tokens" / "left-by-a-lost-task.zst").write_bytes(b"half a frame")
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_corpus_round_trips(spark, tiny_data, tokenizer):
    expected, start = [], 0
    for row in sorted(read_sample_rows(tiny_data), key=lambda row: row["doc_id"]):
        ids = np.array(
            [*encode_without_special_tokens(tokenizer, row["text"]), 2], "<u4"
        )
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, jobs.tokenized_corpus(spark, tiny_data).collect()))
        == expected
    )
