"""Queries that replay stored tables through the streaming jobs in arrival order and return the persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.market import Market
from barloom.sources.store import Store
