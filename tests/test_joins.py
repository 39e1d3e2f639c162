import pytest

from cardsieve.operators.frames import create_local_frame
from cardsieve.operators.joins import join_offset_ranges, lookup_join, salt_hot_keys
from tests.compare import collect_rows

OFFSET_RANGES_SCHEMA = (
    "partition_id bigint, start_offset bigint, end_offset bigint, batch_id bigint"
)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_lookup_join_matches_standard_join(spark, how, broadcast_rows):
    df = spark.range(300).selectExpr("id", "IF(id < 200, 1, nullif(id % 7, 0)) AS key")
    lookup_df = spark.range(4).selectExpr("id AS key", "id * 10 AS value")
    joined_df = lookup_join(
        df, lookup_df, "key", "id", how, broadcast_rows, rows_per_salt=20
    )
    assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key", how))


def test_only_hot_keys_are_salted_and_replicated(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, 1 + id % 100) AS key")
    lookup_df = spark.range(101).selectExpr("id AS key")
    salted_df, replicated_df = salt_hot_keys(
        df, lookup_df, "key", "id", "salt", rows_per_salt=100
    )
    unsalted_rows = [(key, 0) for key in range(1, 101)]
    assert (
        collect_rows(replicated_df) == [(0, salt) for salt in range(10)] + unsalted_rows
    )
    assert (
        max(size for *_, size in collect_rows(salted_df.groupBy("key", "salt").count()))
        < 150
    )


def test_lookup_join_preserves_existing_salt_column(spark):
    df = spark.range(5).selectExpr("id", "id % 2 AS key", "'mine' AS _salt")
    joined_df = lookup_join(
        df, spark.range(1).toDF("key"), "key", "id", broadcast_rows=0
    )
    assert collect_rows(joined_df, "id", "_salt") == [
        (0, "mine"),
        (2, "mine"),
        (4, "mine"),
    ]


@pytest.mark.parametrize(
    "ranges",
    [
        [],
        [
            (0, -5, 1, 1),
            (0, 1, 64, 2),
            (0, 64, 64, 3),
            (0, 66, 5000, 4),
            (1, 63, 65, 5),
        ],
        [(0, 0, 2, 1), (0, 4999, 2**61, 2), (1, 9, 3, 3)],
    ],
)
@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_messages_join_to_containing_offset_range(spark, ranges, broadcast_rows):
    offsets = (-6, -5, 0, 1, 63, 64, 65, 66, 4999, 5000, 2**40, 2**61)
    positions = [(partition, offset) for partition in range(3) for offset in offsets]

    def find_batch_id(partition, offset):
        partition_ranges = (
            offset_range
            for partition_id, *offset_range in ranges
            if partition_id == partition
        )
        return next(
            (
                batch_id
                for start, end, batch_id in partition_ranges
                if start <= offset < end
            ),
            None,
        )

    messages_df = create_local_frame(
        spark, positions, "partition_id bigint, msg_offset bigint"
    )
    joined_df = join_offset_ranges(
        messages_df,
        create_local_frame(spark, ranges, OFFSET_RANGES_SCHEMA),
        broadcast_rows,
    )
    assert collect_rows(joined_df) == [
        (*position, find_batch_id(*position)) for position in positions
    ]
