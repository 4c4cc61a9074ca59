"""Streak and cohort analyses against plain loops, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from lapsewise.plans import analyses, primitives
from lapsewise.sources.feed import load_panel
from tests.compare_rows import rows_match
from tests.panel_loops import Loops

JOBS = [name for name in vars(Loops) if not name.startswith("_")]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def table(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, Loops(load_panel(spark, folder).collect())


@pytest.mark.parametrize("name", JOBS)
def test_matches_loops(spark, table, name):
    folder, loops = table
    job = getattr(analyses, name, None) or getattr(primitives, name)
    ok, difference = rows_match(job(spark, folder).collect(), getattr(loops, name)())
    assert ok, difference
