import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cardsieve.llm import jobs
from cardsieve.llm.sharding import assign_shards, write_shards
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def skewed(spark):
    source_expr = (
        "IF(id % 2 = 0, 'hot', IF(id % 3 = 0, 'warm', IF(id < 300, 'rare', NULL)))"
    )
    return spark.range(6003).selectExpr("id AS doc_id", f"{source_expr} AS source")


def assert_balanced_and_contiguous(
    shard_slots: list[tuple[int, int]], num_shards: int
) -> None:
    sizes = [
        sum(shard == shard_id for shard, _ in shard_slots)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(shard_slots) == [
        (n, slot) for n, size in enumerate(sizes) for slot in range(size)
    ]


def test_shards_and_slot_ranges_preserve_source_proportions(skewed, many_tasks):
    assignments = collect_rows(
        assign_shards(skewed, 10), "shard", "slot", "source", "doc_id"
    )
    assert_balanced_and_contiguous([row[:2] for row in assignments], 10)
    assert sorted(row[3] for row in assignments) == list(range(6003))
    rows_by_shard = [
        [row for row in assignments if row[0] == shard] for shard in range(10)
    ]
    for subset in [*rows_by_shard, assignments[50:150]]:
        source_counts = Counter(row[2] for row in subset)
        for source, size in Counter(row[2] for row in assignments).items():
            assert (
                abs(source_counts[source] - size * len(subset) / len(assignments)) < 2
            )


def test_order_depends_on_seed_but_not_partitioning(skewed):
    def get_ordered_ids(docs, seed):
        assignments = collect_rows(
            assign_shards(docs, 3, seed=seed), "shard", "slot", "doc_id"
        )
        return [doc_id for *_, doc_id in assignments]

    baseline = get_ordered_ids(skewed, 1)
    assert (
        baseline
        == get_ordered_ids(skewed.repartition(5), 1)
        != get_ordered_ids(skewed, 2)
    )
    assert 2500 < sum(baseline[:500]) / 500 < 3500


def test_single_row_sources_are_distributed_across_shards(spark):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "IF(id < 1000, id, -1) AS source"
    )
    singleton_counts = (
        assign_shards(docs, 4).filter("source >= 0").groupBy("shard").count()
    )
    assert [200 < size < 300 for _, size in collect_rows(singleton_counts)] == [
        True
    ] * 4


def test_edge_case_rows_are_assigned_slots_and_keep_their_columns(spark):
    rows = [
        (n, text, None) for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 400_000])
    ]
    rows += [(None, "b", "s"), (None, "a", "s"), (1, "twice", "s"), (1, "twice", "s")]
    docs = with_conflicting_columns(
        documents(spark, rows, "source string"), "shard", "rank", "cell", "row"
    )
    assignments = assign_shards(docs, 40).collect()
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in assignments], 40)
    assert Counter(row[:3] for row in assignments) == Counter(rows)
    assert {row[3:-2] for row in assignments} == {
        ("a.b", "_key", "_record", "rank", "cell", "row")
    }
    assert assign_shards(docs.limit(0), 40).collect() == []


def test_shards_are_written_in_slot_order(skewed, tmp_path, many_tasks):
    write_shards(assign_shards(skewed, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(2001))


def test_sample_corpus_is_sharded_with_sizes_and_checksums(spark, tiny_data):
    texts = {row["doc_id"]: row["text"].encode() for row in read_sample_rows(tiny_data)}
    assignments = collect_rows(jobs.stratified_shards(spark, tiny_data))
    expected = [
        (n, len(texts[n]) + 16, zlib.crc32(texts[n]), "rows") for n in sorted(texts)
    ]
    assert [row[:4] for row in assignments] == expected
    assert_balanced_and_contiguous([row[4:6] for row in assignments], 40)
