"""Tests common to all jobs: the CLI, empty input and query plans."""

import re

import pytest

from seedsift.__main__ import build_parser, main
from seedsift.jobs import JOBS


def _capture_plan(capsys, df) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    ["engineer_features", "add_gaussian_noise", "gaussian_nb_probabilities"]
    + [
        "read_confusion_files",
        "top_feature_importances",
        "read_profile_files",
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, tiny_dir, capsys, name):
    assert not re.search(
        "Exchange|Python|Arrow", _capture_plan(capsys, JOBS[name](spark, tiny_dir))
    )


def test_help_lists_all_commands():
    assert (
        "{analyze,train,ablation,robustness,all,charts,job,jobs}"
        in build_parser().format_help()
    )


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)
