"""Tests for running jobs from the command line."""

import inspect

import pytest

from shopmood.cli import JOBS, main
from shopmood.models.settings import Boosting, ForestParams, Search, build_param_grid
from shopmood.plans.modelling.jobs import QUICK
from tests.support import (
    assert_same_rows,
    read_rows,
    run_reference_query,
    collect_sorted_tuples,
)


@pytest.fixture
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("shopmood.cli.build_session", lambda: spark)


@pytest.mark.usefixtures("shared_session")
def test_cli_runs_job_and_writes_result(spark, awkward_dir, tmp_path, capsys):
    main(["file_manifest", awkward_dir, "--output", str(tmp_path)])
    assert "size_bytes" in capsys.readouterr().out
    assert_same_rows(
        read_rows(f"{tmp_path}/results", "file_manifest"),
        run_reference_query(awkward_dir, "file_manifest"),
    )
    assert len(
        collect_sorted_tuples(spark.read.json(f"{tmp_path}/manifest.json"))
    ) == len(run_reference_query(awkward_dir, "file_manifest"))


def test_cli_rejects_unsupported_job_options(awkward_dir):
    with pytest.raises(SystemExit):
        main(["file_manifest", awkward_dir, "--quick"])


@pytest.mark.usefixtures("shared_session")
def test_job_parameter_is_exposed_as_cli_option(awkward_dir, tmp_path):
    main(
        [
            "repair_review_dates",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--default-date",
            "2020-02-29",
        ]
    )
    reviews = read_rows(f"{tmp_path}/results", "repair_review_dates")
    assert {review["review_day"] for review in reviews if review["was_repaired"]} == {
        "2020-02-29"
    }


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_quick_arguments_match_job_signatures():
    for job_name, kwargs in QUICK.items():
        inspect.signature(JOBS[job_name]).bind("session", "folder", **kwargs)


def test_training_jobs_default_to_full_size_hyperparameters():
    def get_default(job_name, parameter):
        return inspect.signature(JOBS[job_name]).parameters[parameter].default

    subsample_ratios = {"row_share": (0.8, 1), "column_share": (0.8, 1)}
    forecast_search = Search(
        build_param_grid(
            Boosting,
            trees=(400, 600),
            depth=(4, 6, 8),
            rate=(0.05, 0.1),
            **subsample_ratios,
        ),
        5,
    )
    job_overrides = {
        "train_forest_with_holdout": Search(
            build_param_grid(ForestParams, trees=(200, 300), depth=(10, 20)), 3
        ),
        "train_boosted_with_holdout": Search(
            build_param_grid(
                Boosting, trees=(200, 400), depth=(4, 6), rate=(0.05, 0.1)
            ),
            3,
        ),
        "leak_free_score_model": Boosting(400, 4, 0.05),
        "score_with_saved_model": Boosting(400, 4, 0.05),
    }
    for job_name in QUICK.keys() - {"model_leaderboard"}:
        (parameter,) = QUICK[job_name]
        common_default = (
            forecast_search if parameter == "search" else Boosting(300, 6, 0.05)
        )
        assert get_default(job_name, parameter) == job_overrides.get(
            job_name, common_default
        ), job_name
    assert get_default("model_leaderboard", "folds") == 5
    assert [
        len(family) for family in get_default("model_leaderboard", "families").values()
    ] == [2, 9, 9, 27]


@pytest.mark.usefixtures("shared_session")
def test_cli_passes_quick_arguments_only_with_quick_flag(monkeypatch):
    captured_options = []

    def stub_job(spark, data_dir, **options):
        """Record the options passed to a training job."""
        captured_options.append(options)

    monkeypatch.setitem(JOBS, "churn_classifier", stub_job)
    main(["churn_classifier", "folder"])
    main(["churn_classifier", "folder", "--quick"])
    assert captured_options == [{}, QUICK["churn_classifier"]]
