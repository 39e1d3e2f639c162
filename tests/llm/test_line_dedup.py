import re

import pytest
from pyspark.sql.functions import col

from cardsieve.llm import jobs
from cardsieve.llm.line_dedup import LINES, PARAGRAPHS, normalise, remove_repeated_units
from tests.compare import collect_rows, collect_values
from tests.llm.corpora import (
    documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)

FOOTER = "all rights reserved by nobody at all"


def reference_removals(texts: list[str]) -> list[set[int]]:
    """Return the character offsets to remove from each text, using a sequential scan."""
    first_seen, removals = {}, []
    for text_idx, text in enumerate(texts):
        lines = [(m.span(), 1) for m in re.finditer(r".*\n|.+", text)]
        sentences = [(m.span(), 40) for m in re.finditer(r".*?[.!?] +|.+", text)]
        removals.append(set())
        for (start, end), min_length in sorted(lines + sentences):
            unit = normalise(text[start:end])
            location = (text_idx, start)
            if (
                len(unit) >= min_length
                and first_seen.setdefault(unit, location) != location
            ):
                removals[-1].update(range(start, end))
    return removals


@pytest.mark.parametrize("partitions", [1, 4])
def test_keeps_first_occurrence_and_reports_original_offsets(spark, partitions):
    rows = [
        (None, f"{FOOTER}\nno id"),
        (1, f"é😀\n{FOOTER}\nshort\n{FOOTER}"),
        (1, f"é😀\n{FOOTER}\nshort\n{FOOTER}"),
        (2, f"short\n  {FOOTER.upper()} \r\nend"),
        (3, FOOTER),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "removed_chars", "priority", "_finding"
    )
    deduplicated_df = remove_repeated_units(docs.repartition(partitions))
    assert collect_rows(
        deduplicated_df, "doc_id", "text", "removed_spans", "removed_chars"
    ) == [
        (None, "no id", [(0, 37)], 37),
        (1, f"é😀\n{FOOTER}\nshort\n", [(46, 82)], 36),
        (1, f"é😀\n{FOOTER}\nshort\n", [(46, 82)], 36),
        (2, "end", [(0, 47)], 47),
        (3, "", [(0, 36)], 36),
        (4, None, [], 0),
        (5, "", [], 0),
    ]
    assert deduplicated_df.columns == [*docs.columns, "removed_spans"]


@pytest.mark.parametrize("partitions", [1, 3])
def test_removes_short_duplicate_lines_and_keeps_blank_lines(spark, partitions):
    texts = ["Home\nShop\n\n \n*\none", "two\nHOME\n shop \n\n \n*\nthree\ntwo", "*"]
    docs = documents(spark, enumerate(texts)).repartition(partitions)
    expected = [texts[0], "two\n\n \nthree\n", ""]
    assert collect_values(remove_repeated_units(docs), "text", "doc_id") == expected


def test_removes_short_duplicate_paragraphs(spark):
    docs = documents(spark, enumerate(["a\nb\n\nc", "a b\n\nd"]))
    deduplicated_df = remove_repeated_units(docs, [PARAGRAPHS])
    assert collect_values(deduplicated_df, "text", "doc_id") == ["a\nb\n\nc", "d"]


def test_removes_duplicate_sentences_within_lines(spark):
    first_sentence, *rest = (f"{make_text(15, n)}. " for n in range(4))
    texts = [
        f"{make_text(5, name)} {first_sentence}{''.join(rest)}{name}\nlast"
        for name in "ab"
    ]
    docs = documents(spark, enumerate(texts))
    expected = [texts[0], f"{make_text(5, 'b')} {first_sentence}b\n"]
    assert collect_values(remove_repeated_units(docs), "text", "doc_id") == expected
    expected_lines_only = [texts[0], texts[1].removesuffix("last")]
    assert (
        collect_values(remove_repeated_units(docs, [LINES]), "text", "doc_id")
        == expected_lines_only
    )


def test_deduplicates_paragraphs_by_priority(spark):
    rows = [(1, f"{FOOTER}\nagain\n\none"), (2, f"two\n \n{FOOTER} again"), (3, FOOTER)]
    deduplicated_df = remove_repeated_units(
        documents(spark, rows), [PARAGRAPHS], -col("doc_id")
    )
    assert collect_values(deduplicated_df, "text", "doc_id") == [
        "one",
        rows[1][1],
        FOOTER,
    ]


def test_handles_long_text_and_empty_input(spark):
    docs = documents(spark, [(1, f"{FOOTER}\n" * 70_000)])
    assert collect_rows(remove_repeated_units(docs), "text") == [(f"{FOOTER}\n",)]
    assert remove_repeated_units(docs.limit(0)).collect() == []


def test_matches_sequential_reference_on_sample_corpus(spark, tiny_data):
    texts = [
        row["text"]
        for row in sorted(read_sample_rows(tiny_data), key=lambda row: row["doc_id"])
    ]
    actual = sorted(jobs.deduplicated_lines(spark, tiny_data).collect())
    assert any(row.removed_chars for row in actual)
    for row, text, removed in zip(
        actual, texts, reference_removals(texts), strict=True
    ):
        assert {
            offset for span in row.removed_spans for offset in range(*span)
        } == removed
        assert row.text == "".join(
            c for offset, c in enumerate(text) if offset not in removed
        )
