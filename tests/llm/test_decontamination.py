import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import jobs
from cardsieve.llm.cgk import PADDING, WalkHasher, find_closest_passage
from cardsieve.llm.decontamination import (
    BenchmarkIndex,
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from cardsieve.operators.frames import create_local_frame
from tests.compare import collect_rows
from tests.llm.corpora import (
    documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
    make_words,
)

ITEM_SCHEMA = "item_id bigint, text string"


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for symbol in left:
        prev_row, row = row, [row[0] + 1]
        for j, other in enumerate(right):
            row.append(
                min(prev_row[j] + (symbol != other), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(edited)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        edited[pos : pos + num_deleted] = make_words(num_inserted, rng.random())
    return edited


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
    st.lists(st.integers(1, 3), max_size=9),
)
def test_closest_passage_matches_brute_force_search(pattern, text):
    spans = [(start, end) for end in range(len(text) + 1) for start in range(end + 1)]
    expected = min(
        (edit_distance(pattern, text[start:end]), start, end) for start, end in spans
    )
    assert find_closest_passage(np.array(pattern), np.array(text)) == expected


def test_cgk_embedding_preserves_symbol_order_and_similarity():
    row, other = np.random.default_rng(0).integers(1, 2**63, (2, 40))
    shifted = np.append(np.delete(row, 3), 7)
    embedded = WalkHasher(40, range(200), seed=1).embed(np.array([row, shifted, other]))
    symbols = [
        symbol
        for symbol in dict.fromkeys(embedded[:, 0, 0].tolist())
        if symbol != PADDING
    ]
    shifted_distance, other_distance = (
        (embedded[:, :, 0] != embedded[:, :, n]).mean() for n in (1, 2)
    )
    assert symbols == row[: len(symbols)].tolist()
    assert shifted_distance < 0.3 < 0.9 < other_distance


@pytest.mark.parametrize("length", [5, 15, 40, 150])
def test_meets_target_recall_at_max_edit_distance(length):
    rng = random.Random(length)
    items = [make_words(length, (length, n)) for n in range(300)]
    index = BenchmarkIndex(pa.array(map(" ".join, items)))
    copies = (" ".join(apply_random_edits(item, length // 5, rng)) for item in items)
    texts = [
        f"{make_text(n % 3 * 20, n)} {c} {make_text(n % 2 * 20, -n)}"
        for n, c in enumerate(copies)
    ]
    matches = index.search(pa.array(texts))
    assert len(matches) >= 0.96 * len(items)
    for text_idx, item_idx, edits, start, end in matches[::10]:
        assert text_idx == item_idx
        assert (
            edit_distance(items[item_idx], texts[text_idx][start:end].split())
            == edits
            <= length // 5
        )


def test_no_match_beyond_max_edits_or_across_documents():
    item = make_words(20, "item")
    over_edit_limit = [*item[:15], *make_words(5, "other")]
    texts = [
        " ".join(part) for part in (over_edit_limit, item[:10], item[10:], item[:16])
    ]
    matches = BenchmarkIndex(pa.array([" ".join(item)])).search(pa.array(texts))
    assert matches == [(3, 0, 4, 0, len(texts[3]))]


def test_search_ignores_case_and_punctuation():
    item = "große straße, λόγος"
    text = item.upper().replace(",", " --")
    assert BenchmarkIndex(pa.array([item])).search(pa.array([text])) == [
        (0, 0, 0, 0, len(text))
    ]


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_handles_edge_cases_with_single_or_multiple_blocks(spark, block_bytes):
    first = make_text(20, "first")
    second = make_text(30, "second")
    long_text = make_text(300_000, "long")
    items = [
        (1, first),
        (1, first),
        (None, second),
        (3, None),
        (4, "?!"),
        (5, "世界和平"),
    ]
    rows = [
        (None, first),
        (1, None),
        (2, ""),
        (3, f"é😀 {first.upper()}!"),
        (3, "clean"),
    ]
    rows += [(4, f"{long_text} {second}"), (5, "为世界和平而"), (5, "为世界和平而")]
    docs = with_conflicting_columns(documents(spark, rows), "matches", "document")
    args = (
        docs,
        create_local_frame(spark, items, ITEM_SCHEMA),
        SearchConfig(block_bytes=block_bytes),
    )
    actual = (
        find_contamination(*args).select("doc_id", "contaminated", "matches").collect()
    )
    assert sorted(actual, key=lambda row: (row[0] or 0, row[1])) == [
        (None, True, [(1, 0, 0, len(first))]),
        (1, False, []),
        (2, False, []),
        (3, False, []),
        (3, True, [(1, 0, 3, 3 + len(first))]),
        (4, True, [(None, 0, len(long_text) + 1, len(rows[5][1]))]),
        (5, True, [(5, 0, 1, 5)]),
        (5, True, [(5, 0, 1, 5)]),
    ]
    clean_df = drop_contaminated(*args)
    assert clean_df.columns == docs.columns
    assert collect_rows(clean_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "clean"),
    ]


def test_large_benchmark_matches_local_index_without_collecting_to_driver(
    spark, monkeypatch
):
    # The benchmark items and their edited copies are synthetic test data.
    rng = random.Random(0)
    items = [
        make_words(length, n)
        for n, length in enumerate([1, 2, 5, 15, 40, 64, 150] * 20)
    ]
    copies = [" ".join(apply_random_edits(item, len(item) // 5, rng)) for item in items]
    texts = [
        f"{make_text(n % 3 * 20, (n, 0))} {c} {make_text(n % 2, -n)}"
        for n, c in enumerate(copies)
    ]
    passages = [" ".join(item) for item in items]
    expected = BenchmarkIndex(pa.array(passages)).search(pa.array(texts))
    docs = documents(spark, enumerate(texts))
    benchmark = create_local_frame(spark, enumerate(passages), ITEM_SCHEMA)

    monkeypatch.setattr(
        type(docs), "toArrow", lambda _: pytest.fail("a table was gathered")
    )
    actual = find_contamination(
        docs, benchmark, SearchConfig(block_bytes=10_000)
    ).collect()
    assert len(expected) >= 0.96 * len(items)
    assert (
        sorted((row.doc_id, *match) for row in actual for match in row.matches)
        == expected
    )


def test_large_benchmark_without_words_matches_nothing(spark):
    docs = documents(spark, [(1, "a b c")])
    items = create_local_frame(spark, [(1, "?!" * 200)], ITEM_SCHEMA)
    assert drop_contaminated(docs, items, SearchConfig(block_bytes=200)).collect() == [
        (1, "a b c")
    ]


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, "a b c")])
    items = create_local_frame(spark, [(1, "a b c")], ITEM_SCHEMA)
    assert collect_rows(find_contamination(docs, items.limit(0)), "contaminated") == [
        (False,)
    ]
    assert drop_contaminated(docs.limit(0), items).collect() == []


def test_finds_all_exact_matches_in_sample_corpus(spark, small_data):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(small_data)}
    items = {
        row["item_id"]: tokenize(row["text"])
        for row in read_sample_rows(small_data, "benchmark")
    }
    for row in jobs.benchmark_contamination(spark, small_data).collect():
        text = texts.pop(row.doc_id)
        padded_text = f" {' '.join(tokenize(text))} "
        exact_match_ids = {
            n for n, item in items.items() if f" {' '.join(item)} " in padded_text
        }
        assert {
            match.item_id for match in row.matches if match.edits == 0
        } == exact_match_ids
        for item_id, edits, start, end in row.matches:
            assert edit_distance(items[item_id], tokenize(text[start:end])) == edits
    assert not texts
