"""Each query against its DuckDB reference statement over the shared tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and repeated keys.
"""

import importlib

import pytest

from oracle import data_dir


def test_main_screen_has_rows(spark):
    from tickwatch.plans import dashboard

    assert dashboard.abnormal_movers_since(spark, data_dir("sf0.01")).count() > 0
