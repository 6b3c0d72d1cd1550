"""Incremental refreshes against full ones, also after arbitrary steps in time."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from feedwright.operators.reconcile import INVENTORY_COLUMNS
from feedwright.plans import incremental as INC
from feedwright.plans import inventory_jobs as INV


def test_steps_in_time_add_up(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    start = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)
    steps = [start + dt.timedelta(days=d) for d in (0, 3, 3, 11, 40)]
    standing = INV.reconciled(spark, tables, start)
    for last, now in zip(steps[:-1], steps[1:], strict=True):
        result = INC.take_in_changes(spark, tables, scratch, standing, last, now)
        if last == now:  # the same input again
            assert result.where("refreshed").isEmpty()
        standing = result.select(*INVENTORY_COLUMNS)
        assert {tuple(r) for r in standing.collect()} == {tuple(r) for r in INV.reconciled(spark, tables, now).collect()}
