"""SQL arithmetic helpers that yield null for undefined results instead of NaN, infinity or an error."""

from __future__ import annotations

from collections.abc import Iterable


def double(value: float) -> str:
    """Return a SQL double literal. A plain ``0.7`` is parsed as a decimal, and decimal products floor differently."""
    return f"{float(value)!r}D"


def double_array_literal(values: Iterable[float]) -> str:
    """Return SQL for an array of doubles, encoded as one literal so long arrays do not slow down query planning."""
    return f"CAST(split('{' '.join(repr(float(value)) for value in values)}', ' ') AS ARRAY<DOUBLE>)"


def is_finite(x: str) -> str:
    """Return a SQL predicate that is false for infinities and for NaN, which Spark orders above every number."""
    return f"abs({x}) < double('inf')"


def finite_or_null(x: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``x`` with null."""
    return f"if({is_finite(x)}, {x}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null when the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def relative_difference(x: str, base: str) -> str:
    """Return SQL for the relative difference ``(x - base) / base``."""
    return safe_divide(f"({x}) - ({base})", base)


def simple_return(x: str, previous: str) -> str:
    """Return SQL for the simple return from ``previous`` to ``x``."""
    return f"({safe_divide(x, previous)} - 1)"


def round_half_even(x: str, places: int) -> str:
    """Return SQL that scales ``x``, rounds half to even and scales back, all in double precision.

    Alert thresholds were tuned on values rounded this way. ``round`` and ``bround`` use decimal arithmetic
    and give different results near a tie.
    """
    return f"(rint(({x}) * 1e{places}) / 1e{places})"


def price_range(high: str, low: str, close: str) -> str:
    """Return SQL for a bar's high-low range as a fraction of its close."""
    return safe_divide(f"{high} - {low}", close)
