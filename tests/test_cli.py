import pytest

from cardsieve.cli import build_parser, main
from cardsieve.schema import PREDICTORS, PREDICTOR_COLUMNS
from cardsieve.sources.tables import table_path
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming.monitors import read_metrics
from tests.builders import make_messages_df, make_synthetic_history, make_stump_model


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command_line: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
    )


def write_export(spark, path, seed):
    history = make_synthetic_history(spark, 1000, seed).drop("row_id").toPandas()
    column_mapping = {"is_fraud": "Class", **dict(zip(PREDICTOR_COLUMNS, PREDICTORS))}
    history.rename(columns=column_mapping).to_csv(path)


def test_monitor_and_retrain_commands_consume_topic(
    spark, folder, models, command, tiny_data
):
    models.deploy(make_stump_model())
    FolderTopic(folder / "topic").publish(
        make_messages_df(spark, [{"V1": 1, "Class": 1}, {}, "{"])
    )
    options = "--topic-folder @topic --models @models --start earliest --drain"
    command(f"monitor {options} --out @metrics")
    command(
        f"retrain {options} --out @watcher --history {table_path(tiny_data, 'txn_history')}"
    )
    throughput = read_metrics(folder / "metrics" / "throughput").first()
    performance = read_metrics(folder / "metrics" / "performance").first()
    [drift_check] = spark.read.parquet((folder / "watcher" / "checks").path).collect()
    assert (throughput.message_count, throughput.faulty_count) == (3, 1)
    assert (performance.alert_rate, performance.recall) == (0.5, 1)
    assert (drift_check.event_count, drift_check.retrained) == (2, False)


def test_score_command_fails_without_model(command, tmp_path):
    with pytest.raises(FileNotFoundError, match="train and save one"):
        command("score --topic-folder @t --models @m --stores @s --checkpoint @c")
    assert not list(tmp_path.iterdir())


def test_score_command_defaults():
    args = build_parser().parse_args(
        "score --models m --stores s --checkpoint c".split()
    )
    assert (args.threshold, args.batch_size, args.interval, args.start) == (
        0.5,
        1000,
        10,
        "latest",
    )


def test_built_in_job_runs_by_name(spark, folder, command, tiny_data):
    command(f"run class_weights --data {tiny_data} --result @weights")
    assert spark.read.parquet((folder / "weights").path).count() == 2


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert "stream_score_and_route" in capsys.readouterr().out
