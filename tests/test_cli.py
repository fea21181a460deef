import csv
import re

import pytest

from returnrisk.cli import main
from returnrisk.schemas import FEATURES
from returnrisk.sources.store import Store
from tests.made_up import make_edge_case_rows, write_table

SMALL_MODEL_ARGS = [
    "--forest-trees",
    "5",
    "--forest-depth",
    "3",
    "--boosted-trees",
    "2",
    "--folds",
    "2",
]

pytestmark = pytest.mark.usefixtures("spark")


def cli_succeeds(*args) -> bool:
    return main([str(arg) for arg in args]) == 0


@pytest.mark.parametrize("kind", ["parquet", "orc", "sqlite", "catalog"])
def test_reports_missing_source_without_writing_output(tmp_path, capsys, kind):
    source_args = ["--source-type", kind, "--source-path", "nowhere"]
    assert not cli_succeeds("run", *source_args, "--destination", tmp_path / "out")
    assert "not found" in capsys.readouterr().err and not (tmp_path / "out").exists()


def test_rejects_unsupported_source_type(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli_succeeds(
            "run", "--source-type", "punch-cards", "--destination", tmp_path / "out"
        )
    assert (
        "invalid choice" in capsys.readouterr().err and not (tmp_path / "out").exists()
    )


def test_rejects_threshold_given_as_percentage(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli_succeeds("score-entry", "--model", tmp_path, "--threshold", "50")
    assert "from 0 to 1" in capsys.readouterr().err


def test_rejects_destination_with_glob_characters(awkward_tables, tmp_path, capsys):
    source_args = ["--source-path", awkward_tables]
    assert not cli_succeeds(
        "job", "class_balance", *source_args, "--destination", tmp_path / "out[1]"
    )
    assert "as a pattern" in capsys.readouterr().err and not list(tmp_path.iterdir())


def test_downstream_stages_report_missing_prerequisites(tmp_path, capsys):
    assert not cli_succeeds("compare", "--destination", tmp_path)
    assert "build it first" in capsys.readouterr().err
    assert not cli_succeeds("score-entry", "--model", tmp_path)
    assert "train and save one first" in capsys.readouterr().err


def test_pipeline_runs_stage_by_stage(spark, awkward_tables, tmp_path, capsys):
    raw_dir = tmp_path / "raw"
    output_args = ["--destination", tmp_path / "out"]
    assert cli_succeeds(
        "ingest", "--source-path", awkward_tables, "--destination", raw_dir
    )
    assert cli_succeeds(
        "build-features", "--source-path", raw_dir, "--anchor", "latest", *output_args
    )
    assert cli_succeeds("compare", *output_args, *SMALL_MODEL_ARGS)
    assert Store(spark, tmp_path / "out").read("cross_validation").count() == 6
    assert cli_succeeds("save-model", *output_args, *SMALL_MODEL_ARGS)

    model_args = ["--model", tmp_path / "out", "--threshold", "0"]
    capsys.readouterr()
    assert cli_succeeds("score-entry", *model_args, "amount=-12.5")
    assert "|-12.5 " in capsys.readouterr().out

    (tmp_path / "csv").mkdir()
    csv_text = f'{",".join(FEATURES)},desk.no (old)\n{"1," * 12}007\n{"," * 12}\n'
    (tmp_path / "csv" / "a.csv").write_text(csv_text)
    assert cli_succeeds(
        "review-csv", tmp_path / "csv" / "a.csv", *model_args, *output_args
    )
    (export_path,) = (tmp_path / "out" / "high_risk_transactions_threshold_0.0").glob(
        "*.csv"
    )
    desk_numbers = [
        row["desk.no (old)"]
        for row in csv.DictReader(export_path.read_text().splitlines())
    ]
    assert sorted(desk_numbers) == ["", "007"]
    assert cli_succeeds(
        "review-uploads", "--csv-folder", tmp_path / "csv", *model_args, *output_args
    )
    assert (
        Store(spark, tmp_path / "out")
        .read("review_overview")
        .first()["predicted_frauds"]
        == 2
    )

    capsys.readouterr()
    assert cli_succeeds("show-model", "--model", tmp_path / "out")
    assert re.search(
        'forest.*is_first_return.*"anchor": "latest"', capsys.readouterr().out
    )
    assert cli_succeeds(
        "score-table",
        "feature_rows",
        "--source-path",
        awkward_tables,
        *model_args,
        *output_args,
    )
    assert Store(spark, tmp_path / "out").read("scored_table").count() == 150


def test_merge_load_is_idempotent(awkward_tables, tmp_path, capsys):
    for action in ("inserted", "unchanged"):
        assert cli_succeeds(
            "merge-load", "--source-path", awkward_tables, "--destination", tmp_path
        )
        assert re.findall("inserted|updated|unchanged", capsys.readouterr().out) == [
            action
        ]


def test_runs_batch_and_streaming_jobs_by_name(spark, awkward_tables, tmp_path, capsys):
    output_args = ["--destination", tmp_path / "out"]
    assert cli_succeeds(
        "job", "class_balance", "--source-path", awkward_tables, *output_args
    )
    assert Store(spark, tmp_path / "out").read("results/class_balance").count() == 2
    write_table(
        tmp_path / "feed" / "0.parquet", "score_log", make_edge_case_rows()["score_log"]
    )
    feed_args = ["--feed", tmp_path / "feed", "--source-path", awkward_tables]
    assert cli_succeeds("follow", "stream_model_metrics", *feed_args, *output_args)
    assert (tmp_path / "out" / "daily_model_outcomes" / "batch=0" / "_SUCCESS").exists()
    capsys.readouterr()
    assert cli_succeeds(
        "look-up",
        "daily_model_outcomes",
        "--where",
        "model_name = 'lonely'",
        *output_args,
    )
    assert re.findall("lonely|shadow", capsys.readouterr().out) == ["lonely"]
