import re

import duckdb
import pytest

from cardsieve.llm import jobs, jobs_sql
from cardsieve.llm.__main__ import main
from cardsieve.sources.tables import table_path
from tests.compare import assert_same_rows


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [jobs.exact_duplicates, jobs.chat_perspectives])
def test_job_matches_reference_sql(spark, small_data, job):
    with duckdb.connect() as conn:
        for name in ("documents", "conversations"):
            conn.read_parquet(table_path(small_data, name)).to_view(name)
        expected = conn.sql(getattr(jobs_sql, job.__name__.upper())).to_arrow_table()
    assert_same_rows(job(spark, small_data).toArrow(), expected)


@pytest.mark.parametrize("job", [jobs.stratified_shards, jobs.chat_perspectives])
def test_sharding_and_chat_formatting_avoid_python_udfs_and_cross_joins(
    spark, tiny_data, capsys, job
):
    plan = get_query_plan(job(spark, tiny_data), capsys)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_segmentation_prunes_columns_and_avoids_shuffle(spark, tiny_data, capsys):
    plan = get_query_plan(jobs.piece_segmentations(spark, tiny_data), capsys)
    assert "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_cli_runs_job(spark, tiny_data, tmp_path):
    main(
        ["exact_duplicates", "--data", tiny_data, "--result", str(tmp_path / "marked")]
    )
    marked_df = spark.read.parquet(str(tmp_path / "marked"))
    assert marked_df.count() == jobs.read_table(spark, tiny_data, "documents").count()
