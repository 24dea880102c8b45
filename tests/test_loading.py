"""Loads, upserts and replays against reference SQL and the laws they must keep."""

from __future__ import annotations

import pytest

from nestnorm.operators.checks import CheckFailed
from nestnorm.plans import stored


def test_key_check_can_stop_a_load(spark, tables):
    with pytest.raises(CheckFailed):
        stored.unique_key_check(spark, tables, must_pass=True)
