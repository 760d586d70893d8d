"""Staging maps provider column names and types onto the declared feed schema."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from isobar.schemas import HOURLY_FEED
from isobar.sources.feeds import stage_hourly


def test_mixed_case_names_and_wider_types_are_staged(spark):
    raw = spark.createDataFrame(
        [("QA1 1", dt.datetime(2026, 1, 1, 3), dt.datetime(2025, 12, 31, 9), Decimal("4.25"),
          "POINT(1 2)", "extra")],
        "PC_SECT string, Validity_date_and_time timestamp_ntz, Issued_at timestamp_ntz, "
        "Screen_temperature decimal(9,3), POINT string, Other string")
    staged = stage_hourly(raw)
    assert staged.schema == HOURLY_FEED
    assert staged.collect()[0].screen_temperature == Decimal("4.25")


def test_missing_column_is_refused(spark):
    raw = spark.createDataFrame([("QA1 1",)], "pc_sect string")
    with pytest.raises(ValueError, match="lacks declared columns"):
        stage_hourly(raw)
