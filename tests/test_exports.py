import math

import pytest

from cardsieve.operators.frames import create_local_frame
from cardsieve.schema import FIELDS
from cardsieve.sources import exports
from cardsieve.sources.exports import ExportTables
from cardsieve.sources.tables import TABLE_SCHEMAS
from cardsieve.streaming.ingest import build_load_report, start_export_ingest
from tests.builders import make_lines_df
from tests.compare import collect_rows, collect_values


def test_each_file_is_parsed_with_its_own_header(spark, folder):
    lines_df = make_lines_df(
        spark,
        plain=["Unnamed: 0,V1,Amount,Class", "junk,1.5,20,1.0"],
        quoted=[
            '"Amount","transaction_id","V1"\r',
            '"-3e2"," a b ","inf"\r',
            '"",,.5\r',
        ],
    )
    records_df = ExportTables(folder).load(lines_df).read("records")
    assert collect_rows(
        records_df, "line_id", "transaction_id", "v1", "amount", "is_fraud"
    ) == [
        (1, None, 1.5, 20.0, 1),
        (3, " a b ", None, -300.0, None),
        (4, None, 0.5, None, None),
    ]


def test_lines_are_rejected_with_first_applicable_reason(spark):
    # Synthetic test data, deliberately malformed.
    expected_rejections = {
        "": ("blank", None, None),
        " \t\r": ("blank", None, None),
        '""': ("cell_count", 1, None),
        "1,2,x": ("cell_count", 3, None),
        '"1,2",3': ("cell_count", 3, None),
        "V2,V1": ("bad_number", 2, "V2"),
        "1,2\r\r": ("bad_number", 2, "V1"),
    }
    invalid_numbers = (
        " 1",
        "1d",
        "0x1p3",
        "nan",
        "+inf",
        "Infinity",
        "1e",
        ".",
        "-",
        "٣",
        '""1""',
        '"',
    )
    expected_rejections |= {
        f"1,{cell}": ("bad_number", 2, "V1") for cell in invalid_numbers
    }
    valid_lines = [",", "+1.,-.5E+3", "NaN,-inf", "007,1e999"]
    parsed_df = exports.parse_lines(
        make_lines_df(spark, file=["V2,V1", *expected_rejections, *valid_lines])
    )
    rejected_rows = collect_rows(
        exports.get_rejected_lines(parsed_df),
        "line_text",
        "reason",
        "found_cells",
        "bad_field",
    )
    assert {
        text: tuple(rejection) for text, *rejection in rejected_rows
    } == expected_rejections


def test_line_numbers_are_preserved_across_file_splits(spark, folder, tmp_path):
    (tmp_path / "day 1+2").mkdir()
    (tmp_path / "day 1+2" / "100%.csv").write_text(
        "".join(f"{n}\n" for n in range(1, 501))
    )
    (tmp_path / "short.csv").write_text("1\n2")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        lines_df = exports.read_lines(folder)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    line_counts = {"day 1+2/100%.csv": 500, "short.csv": 2}
    assert collect_rows(lines_df, "file_name", "line_no", "line_text") == [
        (name, n, str(n))
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]


def test_large_file_is_split_into_parts_with_headers(spark, folder, tmp_path):
    lines_df = make_lines_df(spark, long=["V1", *"23456"], bare=["V2"])
    exports.write_csv_files(lines_df, folder / "out", ["file_name"], part_lines=3)
    parts = [
        path.read_text().split() for path in sorted(tmp_path.glob("out/*/*/part-*"))
    ]
    assert parts == [["V2"], ["V1", "2"], ["V1", "3", "4", "5"], ["V1", "6"]]


def test_restarted_ingest_does_not_reload_files(folder, tmp_path):
    tables = ExportTables(folder / "tables")
    (tmp_path / "in").mkdir()
    for name, text in {
        "a.csv": "Amount,Class\n2,1\n3,\nx,0\n",
        "b.csv": "Amount\n",
    }.items():
        (tmp_path / "in" / name).write_text(text)
        start_export_ingest(
            folder / "in", tables, folder / "checkpoint", None
        ).awaitTermination()
    assert collect_rows(build_load_report(tables)) == [
        ("a.csv", 2, 1, 1, 1, 2, 5.0),
        ("b.csv", 0, 0, 0, 0, 0, 0.0),
    ]


def test_history_csv_round_trip_preserves_finite_values(spark, folder):
    values = [
        5e-324,
        -1.7976931348623157e308,
        0.1 + 0.2,
        2e-3,
        None,
        math.nan,
        -math.inf,
    ]
    rows = [(n, n, value, *[0.0] * 28, 1, *[0.0] * 4) for n, value in enumerate(values)]
    history_df = create_local_frame(spark, rows, TABLE_SCHEMAS["txn_history"])
    exports.write_history_csv(history_df, folder / "csv")
    actual = collect_values(exports.read_history_csv(folder / "csv"), "v1", "time_s")
    assert actual == [*values[:4], None, None, None]


@pytest.mark.parametrize("index", [[], [""], ["Unnamed: 0"]])
def test_history_index_column_is_dropped_only_if_present(folder, tmp_path, index):
    cells = ["9"] * len(index) + ["1", "-inf"] + ["1"] * 33
    (tmp_path / "h.csv").write_text(
        f"{','.join([*index, *FIELDS])}\n{','.join(cells)}\n"
    )
    assert collect_rows(exports.read_history_csv(folder)) == [(1, None, *[1] * 33)]


def test_history_csv_with_mismatched_header_raises(folder, tmp_path):
    (tmp_path / "h.csv").write_text(
        ",".join(reversed(FIELDS)) + "\n" + ",".join(["1"] * 35)
    )
    with pytest.raises(Exception, match="header does not conform"):
        exports.read_history_csv(folder).collect()
