"""Tests for the command-line interface."""

import inspect

import pytest

from tallyrec import cli
from tallyrec.jobs.rating_table import current_ratings
from tallyrec.jobs.training_data import USER_IDS
from tallyrec.streaming.scoring import daily_error
from tests.comparison import assert_rows_equal
from tests.samples import answers, make_event, events, ratings, read_output_lines

COMMANDS = [
    "respondent-counts in out --multiline",
    "compare-partitioning in out --ranges 3",
    "salary-stats in out --legacy-int32",
    "model-based-cf train test out --rank 2 --no-header",
    "item-based-cf train test out --history test",
    "load-survey in out",
    "load-ratings in out --strict",
    "yearly-pay answers out",
    "country-ranges answers out --ranges 3",
    "prune-ratings train out --threshold 1",
    "encode-ratings train out",
    "extend-dictionaries train store",
    "resume-ratings in store",
    "merge-events train events store",
    "refresh-similarity train events store --threshold 5",
    "train-factors train model --reg 0.1",
    "score-pairs model pairs out",
    "stream item-means inbox store",
    "stream-model daily-error train inbox store",
    "query salary_bands data out",
]


@pytest.mark.parametrize("command", COMMANDS)
def test_parsed_arguments_match_job_signature(command):
    job, kwargs = cli.parse_command(command.split())
    inspect.signature(job).bind("session", **kwargs)


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in cli.QUERIES)


def test_model_based_cf_runs_on_headerless_csv(spark, tmp_path, capsys):
    (tmp_path / "train.csv").write_text("u,a,4\nu,b,4\nv,a,4\nv,b,4\n")
    (tmp_path / "test.csv").write_text("u,a,4\nnew,a,2\n")
    paths = [str(tmp_path / name) for name in ("train.csv", "test.csv", "out")]
    cli.main(
        [
            "model-based-cf",
            *paths,
            *"--no-header --threshold 1 --iterations 3 --reg 0.001".split(),
        ],
        spark,
    )
    cold_start_row, known_user_row = (
        line.rsplit(", ", 1)
        for line in read_output_lines(tmp_path / "out" / "predictions")
    )
    assert (
        cold_start_row == ["new, a", "4.0"]
        and known_user_row[0] == "u, a"
        and float(known_user_row[1]) == pytest.approx(4, abs=0.05)
    )
    assert "Scored: 2 of 2 test rows" in capsys.readouterr().out


def test_incremental_jobs_accept_loaded_ratings(spark, store, tmp_path):
    raw_path, train_path, events_path = (
        str(tmp_path / name) for name in ("raw.csv", "ratings", "inbox")
    )
    (tmp_path / "raw.csv").write_text("user,item,stars\nu,a,4\n")
    events(spark, [make_event(1, "v", "a", 2.0)]).write.parquet(events_path)
    cli.main(["load-ratings", raw_path, str(tmp_path)], spark)
    cli.main(["merge-events", train_path, events_path, store.path], spark)
    assert_rows_equal(
        current_ratings(store), [("u", "a", 4.0, None), ("v", "a", 2.0, 1)]
    )
    cli.main(
        ["stream-model", "daily-error", train_path, events_path, store.path], spark
    )
    assert daily_error(store).first()["rmse"] == 2.0


def test_cli_writes_output_under_query_name(spark, data_dir, tmp_path):
    cli.main(["query", "global_mean", data_dir, str(tmp_path)], spark)
    assert spark.read.parquet(str(tmp_path / "global_mean")).columns == [
        "n",
        "mean_rating",
    ]


def test_table_jobs_write_all_outputs(spark, store, tmp_path):
    survey_path, train_path, output_dir = (
        str(tmp_path / name) for name in ("survey", "train", "out")
    )
    answers(spark, [("a", "10", "Monthly"), ("b", "junk")]).write.parquet(survey_path)
    ratings(spark, [("u", "i", 4.0), ("u", "i", 2.0), ("v", "i", 1.0)]).write.parquet(
        train_path
    )
    for command in ("yearly-pay", "country-ranges"):
        cli.main([command, survey_path, output_dir], spark)
    for command in ("prune-ratings", "encode-ratings"):
        cli.main([command, train_path, output_dir, "--threshold", "1"], spark)
    cli.main(["extend-dictionaries", train_path, store.path], spark)
    expected_counts = {
        "yearly_pay": 1,
        "quarantine": 1,
        "ranges": 2,
        "kept": 2,
        "low_support": 1,
        "encoded": 2,
        "user_ids": 1,
    }
    assert {
        name: spark.read.parquet(f"{output_dir}/{name}").count()
        for name in expected_counts
    } == expected_counts
    assert_rows_equal(store.read(USER_IDS), [("u", 0, 0), ("v", 1, 0)])
