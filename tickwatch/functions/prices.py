"""Price and return arithmetic as column expressions.

Division uses ``try_divide`` so a zero denominator gives NULL (the row is then dropped
or left unscored) instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default band width in standard deviations: the three-sigma rule.
DEFAULT_K = 3.0


def mid_price(bid: Column, ask: Column) -> Column:
    return (bid + ask) / 2


def bid_ask_spread(bid: Column, ask: Column) -> Column:
    """Ask minus bid; negative for a crossed quote, which is kept."""
    return ask - bid


def percent_change(price: Column, previous: Column) -> Column:
    """Percent change against the previous price; NULL when there is none or it is zero."""
    return F.try_divide(price - previous, previous) * 100


def log_return(price: Column, previous: Column) -> Column:
    """Natural-log difference; NULL unless both prices are positive."""
    return F.when((price > 0) & (previous > 0), F.log(price) - F.log(previous))


def upper_limit(mean: Column, stdev: Column, k: float = DEFAULT_K) -> Column:
    return mean + F.lit(k) * stdev


def lower_limit(mean: Column, stdev: Column, k: float = DEFAULT_K) -> Column:
    return mean - F.lit(k) * stdev


def outside_band(value: Column, lower: Column, upper: Column) -> Column:
    """Strictly below the lower or above the upper limit; NULL limits never match."""
    return F.coalesce((value < lower) | (value > upper), F.lit(False))


def score(value: Column, stdev: Column) -> Column:
    """Distance from zero in standard deviations (not centred); NULL when stdev is 0."""
    return F.try_divide(F.abs(value), F.when(stdev != 0, stdev))


def centered_score(value: Column, mean: Column, stdev: Column) -> Column:
    """Distance from the mean in standard deviations; NULL when stdev is 0."""
    return F.try_divide(F.abs(value - mean), F.when(stdev != 0, stdev))


def signed_score(num_of_std_away: Column, pct: Column) -> Column:
    """Score carrying the direction of the move (sign is +1, -1 or 0)."""
    return num_of_std_away * F.signum(pct)
