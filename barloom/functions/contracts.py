"""Option contract ID parsing and formatting, and selection rules for expiries and strikes.

The rules are predicates, so a backfill can filter the contracts that actually traded instead of enumerating the
much larger set of possible contracts.
"""

from __future__ import annotations

from dataclasses import dataclass

from barloom.functions.clock import week_start
from barloom.functions.numeric import double

# ID format: "O:", the root, the expiry as yyMMdd, C or P, and the strike in thousandths as eight digits. Roots may
# contain C, P or digits, so the fields are parsed from the right.
CONTRACT_PARTS = {
    "root": "substring(contract, 3, length(contract) - 17)",
    "expiration_date": (
        "try_cast(concat('20', substring(contract, -15, 2), '-', substring(contract, -13, 2), '-', "
        "substring(contract, -11, 2)) AS DATE)"
    ),
    "option_type": "if(substring(contract, -9, 1) = 'C', 'call', 'put')",
    "strike": "try_cast(right(contract, 8) AS INT) / 1000D",
}
IS_WELL_FORMED = r"contract RLIKE r'^O:[A-Z0-9]+\d{6}[CP]\d{8}\z'"


def contract_stem(root: str, expiry: str, option_type: str) -> str:
    """Return SQL for the part of a contract ID between ``O:`` and the strike."""
    return f"concat({root}, date_format(CAST({expiry} AS TIMESTAMP_NTZ), 'yyMMdd'), upper(left({option_type}, 1)))"


def strike_digits(strike: str) -> str:
    """Return SQL for a strike in thousandths, zero-padded to eight digits."""
    digits = f"string(bigint(rint({strike} * 1000)))"
    return f"if({strike} < 1e5, lpad({digits}, 8, '0'), {digits})"


_DAYS_TO_EXPIRY = "datediff(expiration_date, date)"
_IS_WEEKDAY = "weekday(expiration_date) < 5"
_IS_FRIDAY = "weekday(expiration_date) = 4"
_IS_MON_WED_FRI = "weekday(expiration_date) IN (0, 2, 4)"
_IS_LISTED_DAY = f"if(is_mwf, {_IS_MON_WED_FRI}, {_IS_WEEKDAY})"

# Predicates that select the `expiration_date` values to include on `date`. `is_index` flags funds with daily
# expiries, and `is_mwf` flags the subset restricted to Monday, Wednesday and Friday expiries.
EXPIRY_POLICIES = {
    "three_fridays": f"datediff(expiration_date, {week_start('date_sub(date, 1)')}) IN (4, 11, 18)",
    "mon_wed_fri": f"({_DAYS_TO_EXPIRY} BETWEEN 0 AND 21 AND {_IS_MON_WED_FRI})",
    "two_weeks": f"(datediff(expiration_date, {week_start('date')}) BETWEEN 0 AND 11 AND {_IS_LISTED_DAY})",
    "index_daily": f"(({_DAYS_TO_EXPIRY} BETWEEN 0 AND 4 OR {_DAYS_TO_EXPIRY} BETWEEN 7 AND 14) AND {_IS_LISTED_DAY})",
    "live_chain": f"({_DAYS_TO_EXPIRY} BETWEEN 0 AND if(is_index, 20, 21) AND if(is_index, {_IS_WEEKDAY}, {_IS_FRIDAY}))",
    "alert_pair": f"({_DAYS_TO_EXPIRY} BETWEEN 0 AND 13 AND {_IS_FRIDAY})",
}
EXPIRY_DAY_OFFSETS = range(
    -4, 22
)  # day offsets from the trading date that cover every policy


@dataclass(frozen=True)
class StrikeBand:
    """Strike grid in steps of 0.5 from ``floor(low * close)`` (inclusive) to ``ceil(high * close)`` (exclusive)."""

    low: float
    high: float

    def _ends(self, close: str) -> tuple[str, str]:
        return (
            f"floor({double(self.low)} * {close})",
            f"ceil({double(self.high)} * {close})",
        )

    def contains(self, strike: str, close: str) -> str:
        """Return a SQL predicate that checks whether a strike is on the grid."""
        start, stop = self._ends(close)
        return f"({strike} * 2 = rint({strike} * 2) AND {strike} >= {start} AND {strike} < {stop})"

    def half_units(self, close: str) -> str:
        """Return SQL for an array of all strikes on the grid, multiplied by 2 to make them integers."""
        start, stop = self._ends(close)
        return f"sequence(2 * {start}, 2 * {stop} - 1)"


HOURLY_BAND = StrikeBand(0.70, 1.30)
DAILY_BAND = StrikeBand(0.85, 1.15)
WEEKLY_BAND = StrikeBand(0.75, 1.25)
