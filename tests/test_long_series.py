"""Segmented and unsegmented series produce the same results."""

from __future__ import annotations

import pytest

from barloom import Market
from barloom.functions import series as series_module
from barloom.functions.series import Series
from barloom.operators.term_structure import term_structure
from tests.support.made_up import make_bar, table


def test_segment_size_is_bounded_and_each_row_has_one_owner(market):
    segments_df = Series(market.session(), segment_rows=100).segments(
        "v", before=20, after=5
    )
    assert (
        segments_df.groupBy("symbol", "segment")
        .count()
        .agg({"count": "max"})
        .first()[0]
        == 125
    )
    assert segments_df.filter("owned").count() == market.session().count()


def test_only_long_series_are_split(market, monkeypatch):
    monkeypatch.setattr(series_module, "_SURELY_SHORT_BYTES", 0)
    assert market.half_hours().segment_rows is None
    monkeypatch.setattr(series_module, "SEGMENT_ROWS", 256)
    assert market.half_hours().segment_rows == 256
    duplicates_df = table(market.spark, "bars", [make_bar("2024-01-02 10:00")] * 300)
    assert Market(market.spark, bars=duplicates_df).half_hours().segment_rows is None
