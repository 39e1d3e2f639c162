import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.arrays import ChunkCache, KeyIndex, iter_slices
from cardsieve.llm.corpus import apply_text_kernel
from cardsieve.llm.sampling import sample_texts, build_sampling_keys
from cardsieve.llm.words import split_words, word_positions
from tests.compare import collect_rows
from tests.llm.corpora import documents, make_text

WORD_PATTERN = r"[世界の]|(?:(?![世界の])[\p{L}\p{M}\p{N}])+"


@settings(deadline=None)
@given(st.lists(st.text("aB1 .\né\u0301Ж世界の😀𝐚", max_size=12), max_size=5))
def test_word_splitting_matches_reference_regex(texts):
    vocabulary, codes, offsets = split_words(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        expected = list(regex.finditer(WORD_PATTERN, text.lower()))
        assert vocabulary.take(codes[start:stop]).to_pylist() == [
            word[0] for word in expected
        ]
        assert list(zip(*word_positions(text))) == [word.span() for word in expected]


def test_slices_cover_batch_without_splitting_long_values():
    texts = pa.array(["ab", "", "c" * 20, "d", "ef", "ghi"])
    assert list(iter_slices(texts, 5)) == [slice(0, 3), slice(3, 5), slice(5, 6)]
    assert list(iter_slices(texts[:0])) == []


def test_key_index_returns_all_matching_rows():
    query_indices, row_indices = KeyIndex(np.array([7, 3, 7])).matches(
        np.array([5, 7, 3])
    )
    assert (query_indices.tolist(), row_indices.tolist()) == ([1, 1, 2], [0, 2, 1])


def test_chunk_cache_avoids_recomputation_and_eviction_preserves_results():
    for max_bytes, expected_misses in ((1 << 20, 3), (0, 5)):
        misses = []
        cache = ChunkCache(
            lambda chunks: misses.extend(chunks) or pc.utf8_upper(chunks), max_bytes
        )
        for chunks in ("aba", "bca"):
            actual = cache(pa.array(list(chunks), pa.large_string()))
            assert actual.to_pylist() == list(chunks.upper())
        assert len(misses) == expected_misses


def test_invalid_utf8_is_replaced_before_kernel_runs(spark):
    # 0xFF is used deliberately because it is never valid in UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        invalid_df.select(apply_text_kernel(lambda texts: texts, "string")).first()[0]
        == "a�b"
    )


def test_training_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    rows = [(n, make_text(20, n % 200), "big") for n in range(400)]
    rows += [
        (-1, "rare", "small"),
        (-2, "x" * 9000, "small"),
        (-3, None, "small"),
        (-4, "y", None),
    ]
    docs = documents(spark, rows, "label string")
    samples = [
        collect_rows(
            sample_texts(df, build_sampling_keys(df, "label"), 8000), "label", "text"
        )
        for df in (docs, docs.repartition(5))
    ]
    *majority_rows, minority_row = samples[0]
    assert samples[0] == samples[1]
    assert minority_row == ("small", "rare")
    assert len(set(majority_rows)) == len(majority_rows)
    assert 7000 < sum(len(text) + 128 for _, text in majority_rows) <= 8000
