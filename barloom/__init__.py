"""Barloom: point-in-time features, labels, alerts and option analytics for market data, on Spark."""

import logging

from barloom.market import Market
from barloom.session import build_session
from barloom.sources.scopes import Span
from barloom.sources.store import Store

__all__ = ["Market", "Span", "Store", "build_session"]

logging.getLogger(__name__).addHandler(logging.NullHandler())
