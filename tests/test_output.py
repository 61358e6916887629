"""Stored results go to fresh folders and never replace existing data."""

from __future__ import annotations

import os

import pytest
from reelrank.session import new_location, work_root


def test_new_locations_are_fresh_and_below_the_work_root(spark):
    root = work_root(spark)
    a, b = new_location(spark, "x"), new_location(spark, "x")
    assert a != b and a.startswith(root) and not os.path.exists(a)
