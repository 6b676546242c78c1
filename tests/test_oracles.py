"""Every job with an SQL statement of its result returns the same rows as DuckDB runs.

Run over the regular tables and over the small table set full of nulls,
repeated rows and repeated keys.
"""

import importlib

import pytest

from tests.helpers import assert_same_rows, data_dir, duck

MODULES = [
    "lessonlens.plans.engagement", "lessonlens.plans.view_records", "lessonlens.plans.exams",
    "lessonlens.plans.logs", "lessonlens.plans.subtitles", "lessonlens.plans.quality",
    "lessonlens.plans.gym", "lessonlens.plans.houses", "lessonlens.plans.trials",
    "lessonlens.plans.subscribers", "lessonlens.plans.audience", "lessonlens.plans.partners", "lessonlens.plans.appraisal", "lessonlens.streaming.logs",
    "lessonlens.streaming.views", "lessonlens.streaming.milestones",
]


def _cases():
    cases = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.endswith("_job") and hasattr(module, attr[:-4].upper() + "_SQL"):
                cases.append(pytest.param(name, attr[:-4], id=attr[:-4]))
    return cases


CASES = _cases()


def _check(spark, module_name, job, scale):
    module = importlib.import_module(module_name)
    base = data_dir(scale)
    expected = duck(base).execute(getattr(module, job.upper() + "_SQL")).df()
    assert_same_rows(getattr(module, job + "_job")(spark, base), expected)


@pytest.mark.parametrize("module_name,job", CASES)
def test_matches_sql(spark, module_name, job):
    _check(spark, module_name, job, "sf0.01")


@pytest.mark.parametrize("module_name,job", CASES)
def test_matches_sql_on_odd_rows(spark, module_name, job):
    _check(spark, module_name, job, "odd")


def test_every_module_has_oracles():
    assert len(CASES) >= 50
