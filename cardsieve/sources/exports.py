"""Read and write CSV exports in which each file has its own header.

Spark's CSV reader applies one header to all files, so exports are read as numbered lines and each
line is joined to its file's header. Cells never contain commas. A data line is a valid *record*
unless it fails one of these checks, in which case it is *rejected* with the first matching reason:

``blank``       the line contains only whitespace
``cell_count``  the cell count differs from the header's
``bad_number``  a field's cell is not empty, ``NaN``, ``inf``, ``-inf`` or a decimal number
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    floor,
    get,
    lit,
    nullif,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from cardsieve.folders import Folder
from cardsieve.functions.columns import let, drop_last_byte
from cardsieve.functions.numbers import clean_columns, finite, label
from cardsieve.operators.frames import compute_once
from cardsieve.operators.joins import lookup_join
from cardsieve.schema import (
    FIELDS,
    FIELD_COLUMNS,
    FIELD_SCHEMA,
    ID_KEY,
    INDEX_HEADER,
    to_column_name,
)
from cardsieve.sources.tables import Batch, TableSet
from cardsieve.workspace import checkpoint

LINE_COLUMNS = ("line_id", "file_name", "line_no")
LINES_PER_PART = 100_000

_REJECTION_COLUMNS = ("reason", "expected_cells", "found_cells", "bad_field")
_REJECTION_SCHEMA = (
    "reason string, expected_cells int, found_cells int, bad_field string"
)
_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint"
_NUMBER_PATTERN = r"(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|-?inf)?+"
_NUMBER_LIST_PATTERN = rf"\A{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*+\z"
_BLANK_PATTERN = r"\A[ \t\r]*\z"
_QUOTED_CELL_PATTERN = r'(?<![^,])"([^,]*)"(?![^,])'


def parse_lines(lines: DataFrame, clean: bool = True) -> DataFrame:
    """Validate each line against its file's header and parse the fields of valid records.

    ``line_kind`` is 'header', 'rejected' or 'record'. Rejected lines have a ``reason``,
    ``expected_cells``, ``found_cells`` and ``bad_field``. Records have ``transaction_id`` and the
    fields, with null for missing numbers. If ``clean`` is False, fields keep their raw values:
    null only if the file lacks the field, and NaN for an empty cell.
    """
    with_headers = lookup_join(lines, _parse_headers(lines), "file_name", "line_no")
    validated = compute_once(with_headers, "_line", _parse_and_validate_line())
    reason = col("_line.reason")
    numbers = col("_line.numbers")
    kind = when(col("line_no") == 1, "header").when(reason.isNull(), "record")

    def parse_cell(cell: Column) -> Column:
        return when(cell == "", math.nan).otherwise(cell.try_cast("double"))

    values = transform(numbers, parse_cell)
    classified = validated.select(
        *lines.columns,
        kind.otherwise("rejected").alias("line_kind"),
        reason,
        "expected_cells",
        when(reason != "blank", col("_line.size")).alias("found_cells"),
        when(reason == "bad_number", _first_invalid_field(numbers)).alias("bad_field"),
        nullif("_line.id", lit("")).alias(ID_KEY),
        when(kind == "record", transform(values, finite) if clean else values).alias(
            "_values"
        ),
    )
    field_exprs = (
        f"get(_values, {i}) AS {column}" for i, column in enumerate(FIELD_COLUMNS)
    )
    parsed = classified.selectExpr("* EXCEPT (_values)", *field_exprs)
    return parsed.withColumn("is_fraud", label("is_fraud")) if clean else parsed


def get_valid_records(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``parse_lines``."""
    return parsed_lines.filter("line_kind = 'record'").select(
        *LINE_COLUMNS, ID_KEY, *FIELD_COLUMNS
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection details and original text."""
    rejected = parsed_lines.filter("line_kind = 'rejected'")
    return rejected.select(*LINE_COLUMNS, *_REJECTION_COLUMNS, "line_text")


class ExportTables(TableSet):
    """Output tables for exports. Each line is routed to ``records``, ``rejected`` or ``headers``."""

    def __init__(self, folder: Folder):
        super().__init__(
            folder,
            {
                "records": f"{_LINE_SCHEMA}, {ID_KEY} string, {FIELD_SCHEMA}",
                "rejected": f"{_LINE_SCHEMA}, {_REJECTION_SCHEMA}, line_text string",
                "headers": f"{_LINE_SCHEMA}, line_text string",
            },
        )

    def load(self, lines: DataFrame, batch: Batch | None = None) -> "ExportTables":
        """Load the lines of complete files: append as ``batch`` if given, else fill empty tables."""
        routed = parse_lines(lines).selectExpr(
            """CASE line_kind WHEN 'record' THEN 'records' WHEN 'header' THEN 'headers'
                              ELSE 'rejected' END AS destination""",
            *LINE_COLUMNS,
            *_REJECTION_COLUMNS,
            "IF(line_kind = 'record', NULL, line_text) AS line_text",
            ID_KEY,
            *FIELD_COLUMNS,
        )
        if batch:
            self.append(routed, batch)
        else:
            self.fill(routed)
        return self


def read_lines(folder: Folder) -> DataFrame:
    """Read a file, or all files under a folder, as numbered lines."""
    return number_lines(scan_files(folder))


def scan_files(folder: Folder, streaming: bool = False, **options: object) -> DataFrame:
    """Read a file, or all files under a folder, as raw lines for ``number_lines``."""
    reader = folder.spark.readStream if streaming else folder.spark.read
    raw_lines = reader.options(recursiveFileLookup=True, **options).text(
        folder.path, lineSep="\n"
    )
    path = expr(
        "url_decode(replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B'))"
    )
    relative_path = substr(path, lit(len(folder.absolute_path().rstrip("/")) + 2))
    return raw_lines.select(
        col("_metadata.file_block_start").alias("block_start"),
        coalesce(nullif(relative_path, lit("")), "_metadata.file_name").alias(
            "file_name"
        ),
        col("value").alias("line_text"),
    )


def number_lines(raw_lines: DataFrame, ids: Folder | None = None) -> DataFrame:
    """Assign each line a per-file ``line_no`` and a global ``line_id`` in file order.

    IDs start at 0 unless they are reserved from ``ids``, a folder shared by multiple scans.

    Large files are read in parallel blocks. Each block numbers its own lines and offsets them by
    the line count of the preceding blocks, which avoids shuffling the lines themselves.
    """
    lines = checkpoint(
        raw_lines.selectExpr(
            "monotonically_increasing_id() AS place",
            "struct(file_name, block_start) AS block",
            "line_text",
        )
    )
    first_id = ids.reserve(lines.count()) if ids else 0

    def compute_offset(window: WindowSpec) -> Column:
        """Return each block's numbering offset. The window processes only one row per block."""
        return F.sum(count("*")).over(window.orderBy("block")) - F.max("place")

    block_offsets = lines.groupBy("block").agg(
        (compute_offset(Window.partitionBy()) + first_id - 1).alias("to_id"),
        compute_offset(Window.partitionBy("block.file_name")).alias("to_line_no"),
    )
    return lookup_join(lines, block_offsets, "block", "place").selectExpr(
        "place + to_id AS line_id",
        "block.file_name",
        "place + to_line_no AS line_no",
        "line_text",
    )


def write_csv_files(
    lines: DataFrame,
    folder: Folder,
    partition_by: Sequence[str],
    part_lines: int = LINES_PER_PART,
) -> None:
    """Write numbered lines as CSV files, partitioned by the ``partition_by`` columns.

    Large files are split into parts that are written in parallel, each starting with the header.
    """
    part = floor(col("line_no") / part_lines).alias("part")
    with_part = lines.select(*partition_by, "line_no", "line_text", part)
    repeated_headers = (
        with_part.groupBy(*partition_by)
        .agg(F.max("part").alias("last"))
        .filter("last > 0")
        .join(with_part.filter("line_no = 1"), list(partition_by))
        .selectExpr(
            *partition_by, "line_no", "line_text", "explode(sequence(1L, last))"
        )
    )
    sorted_lines = (
        with_part.union(repeated_headers)
        .repartition(*partition_by, "part")
        .sortWithinPartitions(*partition_by, "part", "line_no")
    )
    sorted_lines.drop("line_no").write.partitionBy(*partition_by, "part").text(
        folder.path
    )


def write_history_csv(history: DataFrame, folder: Folder) -> None:
    """Export the training table as CSV files with a header and ``row_id`` as the index column."""
    renamed = history.selectExpr(
        f"row_id AS `{INDEX_HEADER}`",
        *(f"{to_column_name(name)} AS `{name}`" for name in FIELDS),
    )
    renamed.write.csv(folder.path, header=True)


def read_history_csv(folder: Folder) -> DataFrame:
    """Read CSV files containing an optional index column followed by exactly ``FIELDS``, in order.

    The scan fails on a header mismatch or a malformed line.
    """
    first_line = folder.spark.read.text(folder.path).first()
    first_column = first_line[0].split(",")[0].strip('"') if first_line else None
    index_schema = (
        [f"`{first_column}` string"] if first_column in (INDEX_HEADER, "") else []
    )
    schema = ", ".join([*index_schema, *(f"`{name}` double" for name in FIELDS)])
    raw_history = folder.spark.read.csv(
        folder.path,
        schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        positiveInf="inf",
        negativeInf="-inf",
    )
    return raw_history.select(*FIELDS).toDF(*FIELD_COLUMNS).select(*clean_columns())


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's cell count and the positions of its ID and fields (-1 if absent)."""

    def find_position(name: Column) -> Column:
        return (array_position("header", name) - 1).cast("int")

    headers = lines.filter("line_no = 1").withColumn("header", _split_cells())
    return headers.select(
        "file_name",
        size("header").alias("expected_cells"),
        transform(lit(list(FIELDS)), find_position).alias("_positions"),
        find_position(lit(ID_KEY)).alias("_id_position"),
    )


def _parse_and_validate_line() -> Column:
    """Return a struct of ``reason``, ``size`` (cell count), ``id`` and ``numbers`` in field order."""

    def select_field_cells(cells: Column) -> Column:
        return transform("_positions", lambda position: get(cells, position))

    def validate(cells: Column, numbers: Column) -> Column:
        reason = (
            when(col("line_no") == 1, None)
            .when((size(cells) == 1) & col("line_text").rlike(_BLANK_PATTERN), "blank")
            .when(size(cells) != col("expected_cells"), "cell_count")
            .when(~concat_ws(",", numbers).rlike(_NUMBER_LIST_PATTERN), "bad_number")
        )
        return struct(
            reason.alias("reason"),
            size(cells).alias("size"),
            get(cells, "_id_position").alias("id"),
            numbers.alias("numbers"),
        )

    return let(
        _split_cells(),
        lambda cells: let(
            select_field_cells(cells), lambda numbers: validate(cells, numbers)
        ),
    )


def _first_invalid_field(numbers: Column) -> Column:
    fields = arrays_zip(
        "_positions", numbers.alias("cell"), lit(list(FIELDS)).alias("name")
    )
    return array_min(
        F.filter(fields, lambda field: ~field["cell"].rlike(_NUMBER_LIST_PATTERN))
    )["name"]


def _split_cells() -> Column:
    """Split a line into cells, stripping one trailing carriage return and one quote pair per cell."""
    text = col("line_text")
    line = when(text.endswith("\r"), drop_last_byte(text)).otherwise(text)
    unquoted = regexp_replace(line, _QUOTED_CELL_PATTERN, "$1")
    return split(when(text.contains('"'), unquoted).otherwise(line), ",")
