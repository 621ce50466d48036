"""End-to-end CLI tests that run commands in sequence on synthetic transaction history."""

import pytest

from cardsift import cli
from cardsift.functions.headers import header
from cardsift.functions.lines import CSV_HEADER
from cardsift.jobs.train import read_training_table
from cardsift.sources.lake import Hours, read_lake, read_lake_merged_schema
from cardsift.sources.topics import FolderTopic
from cardsift.streaming import feed, monitors
from tests.support import make_random_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""

    def run_command(command: str) -> int:
        return cli.main(command.replace("@", f"{tmp_path}/").split(), spark)

    lines = [",".join(map(str, row.values())) for row in make_random_rows(400)]
    (tmp_path / "history.csv").write_text("\n".join([CSV_HEADER, *lines]))
    return run_command


def test_end_to_end_from_csv_to_alerts_and_retraining(spark, tmp_path, run):
    stream_args = "--checkpoint @progress --drain"
    for command in [
        "train-sampled --csv @absent.csv @history.csv --model @model --share 0.5",
        "publish --csv @history.csv --sink @transactions --report @report",
        f"screen --source @transactions --sink @alerts --bucket @bucket --model @model --threshold 1.5 {stream_args}",
        f"custom-alerts --source @transactions --sink @alerts --rule wide=abs(v3)>=2 {stream_args}",
        f"alert-feed --source @alerts --output @feed {stream_args}",
        f"alert-cases --source @alerts --output @cases {stream_args}",
        f"monitor-transactions --source @transactions --model @model --output @monitors {stream_args}",
        "compact-lake --lake @bucket/raw/transactions --output @compacted",
        "retrain --lake @compacted --model @model",
        "create-training-table --csv @history.csv --output @examples",
        "merge-training-table --lake @compacted --output @examples --first-hour 2025-01-01--00",
        "serve --source @transactions --sink @served --bucket @other --model @model --checkpoint @serving --drain",
    ]:
        assert run(command) == 0, command
    rows = make_random_rows(400)
    alert_counts = dict(
        FolderTopic(f"{tmp_path}/alerts")
        .read(spark)
        .groupBy(header("detector"))
        .count()
        .collect()
    )
    assert alert_counts["rule"] == sum(row["amount"] > 1.5 for row in rows)
    assert (
        alert_counts["wide"] == sum(abs(row["v3"]) >= 2 for row in rows)
        and alert_counts["model"] > 0
    )
    assert feed.read_alert_feed(spark, f"{tmp_path}/feed").count() == sum(
        alert_counts.values()
    )
    assert (
        feed.read_cases(spark, f"{tmp_path}/cases")
        .groupBy()
        .sum("model_alerts")
        .first()[0]
        == alert_counts["model"]
    )
    alert_rate_df = monitors.read_monitor(spark, f"{tmp_path}/monitors/alert_rate")
    assert alert_rate_df.groupBy().sum("message_count").first()[0] == 400
    assert read_lake(spark, f"{tmp_path}/compacted").count() == 400
    assert read_training_table(spark, f"{tmp_path}/examples").groupBy(
        "origin"
    ).count().collect() == [("both", 400)]
    served_df = FolderTopic(f"{tmp_path}/served").read(spark)
    assert served_df.select(header("model_version", "int")).distinct().collect() == [
        (2,)
    ]


def test_jobs_and_maintenance_on_exported_tables(spark, tmp_path, run, data_root):
    data_dir = data_root / "sf0.001"
    stream_args = "--checkpoint @progress --drain"
    lake_args = f"--lake {data_dir}/lake_rows.parquet --last-hour 2025-03-07--23"
    for command in [
        f"import-model --scalers {data_dir}/saved_models.parquet --trees {data_dir}/saved_trees.parquet --name full --model @m",
        f"copy-lake {lake_args} --bucket @bucket",
        f"backfill-alerts {lake_args} --model @m --output @backfill",
        f"promote {lake_args} --model @m",
        "republish --lake @bucket/raw/transactions --sink @replay",
        f"rule-alerts --source @replay --sink @alerts --threshold 50 --once {stream_args}",
        f"model-alerts --source @replay --sink @alerts --model @m {stream_args}",
        f"archive --source @replay --bucket @again --keep-unlabelled {stream_args}",
        "deduplicate-lake --lake @again/raw/transactions --output @distinct",
        f"resume-feed --source @alerts --commits {data_dir}/offset_commits.parquet --output @feed {stream_args}",
        f"monitor-alerts --source @alerts --output @bursts {stream_args}",
        f"migrate-lake --lake {data_dir}/lake_text_lines.parquet --output @migrated --report @unconverted",
        "load-history --csv @history.csv --output @typed",
    ]:
        assert run(command) == 0, command
    first_day_df = read_lake(
        spark, f"{data_dir}/lake_rows.parquet", Hours.of_day("2025-03-07")
    )
    deduplicated_df = read_lake(
        spark, f"{tmp_path}/distinct", further="copy_count bigint"
    )
    assert (
        deduplicated_df.groupBy().sum("copy_count").first()[0] == first_day_df.count()
    )
    bursts_df = (
        monitors.read_alert_bursts(spark, f"{tmp_path}/bursts")
        .groupBy("detector")
        .sum("alert_count")
    )
    alert_counts = {"model": 0, **dict(bursts_df.collect())}
    assert (
        alert_counts["rule"]
        == deduplicated_df.filter("amount > 50 AND NOT isnan(amount)").count()
    )
    assert alert_counts["model"] == read_lake(spark, f"{tmp_path}/backfill").count()
    assert feed.resumed_feed_table(spark, f"{tmp_path}/feed").read().count() == sum(
        alert_counts.values()
    )


def test_export_backlog_and_label_correction_commands(spark, tmp_path, run):
    path_args = "--source @transactions --sink @alerts --bucket @bucket --positions @positions --checkpoint @progress"
    for command in [
        "load-exports --exports @history.csv --output @loaded",
        "train-on-export --exports @history.csv --model @model",
        "score-export --exports @history.csv --model @model --save-to @scores",
        "export-pipeline --model @model --pipeline @pipeline",
        "publish --csv @history.csv --sink @transactions --report @report",
        f"screen {path_args} --model @model --drain",
        f"backlog {path_args} --save-to @backlog",
        "recover-and-screen --bucket @bucket --sink @alerts --model @model",
        "correct-labels --lake @bucket/raw/transactions --labels @bucket/raw/transactions",
    ]:
        assert run(command) == 0, command
    flagged_count = (
        spark.read.parquet(f"{tmp_path}/scores").filter("prediction = 1").count()
    )
    backlog_df = (
        spark.read.parquet(f"{tmp_path}/backlog")
        .groupBy("group_name")
        .sum("pending_count", "output_count")
    )
    assert sorted(backlog_df.collect()) == [
        ("archive", 0, 400),
        ("model", 0, flagged_count),
        ("rule", 0, 0),
    ]
    assert spark.read.parquet(f"{tmp_path}/loaded/lines").count() == 400


def test_commands_with_user_supplied_files_models_and_code(spark, tmp_path, run):
    def read_table(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    stream_args = "--source @transactions --checkpoint @progress --drain"
    example_module = "cardsift.plans.custom"
    (tmp_path / "quoted.csv").write_text("Amount,Till\n2500,web\nlots,web\n")
    for command in [
        "publish-export --exports @history.csv --sink @transactions --report @report --single-line",
        "publish-export --exports @quoted.csv --sink @transactions --report @report",
        "load-inferred --exports @quoted.csv --output @loaded",
        f"archive {stream_args} --bucket @bucket --progress-log @log --phase-log @phases",
        "recover-rejects --bucket @bucket --keep till=text:Till",
        "throughput --logs @log --save-to @throughput",
        "phase-timings --logs @phases --save-to @timings",
        "train-pipeline --lake @bucket/raw/transactions --pipeline @pipeline --stage cardsift.operators.stages:Oddness",
        "promote-pipeline --lake @bucket/raw/transactions --pipeline @pipeline",
        f"pipeline-alerts {stream_args} --sink @flagged --pipeline @pipeline --scores @scores",
        f"field-alerts {stream_args} --sink @alerts --field till=text:Till --rule online=till='web'",
        f"map-records {stream_args} --function {example_module}:outlying_components --output @outliers "
        "--columns `name`string,`value`double,`keys`int",
        f"scorer-alerts {stream_args} --sink @exposed --scorer {example_module}:exposure_score --columns `score`double "
        "--alert-when score>1 --output @quarantine",
        f"rule-alerts {stream_args} --sink @large --once --threshold 1.5",
        "audit-memory --source @large --checkpoint @progress --save-to @memory",
    ]:
        assert run(command) == 0, command
    amounts = [row["amount"] for row in make_random_rows(400)]
    assert [
        read_table(name).count()
        for name in ("loaded/rows", "bucket/raw/transactions", "scores")
    ] == [2, 401, 400]
    assert (
        read_lake_merged_schema(spark, f"{tmp_path}/bucket/raw/transactions")
        .filter("till = 'web'")
        .count()
        == 1
    )
    assert read_table("throughput").select(
        "message_count", "output_count"
    ).collect() == [(402, 400)]
    assert {row.input_rows for row in read_table("timings").collect()} == {402}
    assert (
        FolderTopic(f"{tmp_path}/alerts").read(spark).select(header("till")).collect()
        == [("web",)] * 2
    )
    assert read_table("quarantine/rejects").filter("status = 'failed'").count() == sum(
        amount <= 0 for amount in amounts
    )
    assert read_table("memory").filter("remembered").count() == sum(
        amount > 1.5 for amount in amounts
    )


def test_run_all_runs_every_stage(run, capsys):
    path_args = "--source @transactions --sink @alerts --bucket @bucket --model @model --report @report"
    assert run(f"run-all --csv @history.csv {path_args} --checkpoint @progress") == 0
    assert "alerted" in capsys.readouterr().out


def test_last_hour_rejects_date_without_hour(run, caplog):
    assert (
        run("compact-lake --lake @lake --output @compacted --last-hour 2025-03-07") == 1
    )
    assert "yyyy-MM-dd--HH" in caplog.text


def test_missing_input_logs_error_and_exits_nonzero(run, caplog):
    assert run("train-full --csv @absent.csv --model @model") == 1
    assert "no history can be read" in caplog.text


def test_report_runs_plan_by_name(spark, tmp_path, run, data_root):
    assert (
        run(
            f"report --plan feature_moments --data {data_root}/sf0.001 --save-to @moments"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/moments").count() == 29


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--" in capsys.readouterr().out
