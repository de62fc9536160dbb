"""The 24-hour change indicators and their message encoding.

For a price `now` and the price `base` of 24 hours earlier:

  diff        = now - base                      (in the prices' own type)
  performance = now / base - 1                  (double; NULL when base is 0)
  growth      = (now / base) ** (1 / 24) - 1    (double; compound hourly rate)

A NULL operand gives NULL; a negative ratio gives NaN growth.  Division uses
`try_divide`, so results are the same with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INDICATOR_FIELDS = (
    "btc_diff",
    "btc_performance",
    "btc_growth",
    "eth_diff",
    "eth_performance",
    "eth_growth",
)

# Short prefix of each coin in indicator names.
COIN_PREFIX = {"bitcoin": "btc", "ethereum": "eth"}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def diff(now: Column | str, base: Column | str) -> Column:
    return _c(now) - _c(base)


def ratio(now: Column | str, base: Column | str) -> Column:
    return F.try_divide(_c(now).cast("double"), _c(base).cast("double"))


def performance(now: Column | str, base: Column | str) -> Column:
    return ratio(now, base) - F.lit(1.0)


def growth(now: Column | str, base: Column | str, periods: int = 24) -> Column:
    return F.pow(ratio(now, base), F.lit(1.0 / periods)) - F.lit(1.0)


def basket_total(*prices: Column | str, dtype: str = "float") -> Column:
    """Sum of prices with NULL counted as zero, kept in the prices' own type."""
    zero = F.lit(0).cast(dtype)
    total = None
    for p in prices:
        term = F.coalesce(_c(p), zero)
        total = term if total is None else total + term
    return total


def indicator_columns(
    coins: Sequence[str] = ("bitcoin", "ethereum"), currency: str = "usd", periods: int = 24
) -> dict[str, Column]:
    """Indicator columns from wide `<coin>_<currency>` and `<coin>_<currency>_yesterday` columns."""
    out: dict[str, Column] = {}
    for coin in coins:
        p = COIN_PREFIX.get(coin, coin)
        now, base = f"{coin}_{currency}", f"{coin}_{currency}_yesterday"
        out[f"{p}_diff"] = diff(now, base)
        out[f"{p}_performance"] = performance(now, base)
        out[f"{p}_growth"] = growth(now, base, periods)
    return out


def drop_empty(df: DataFrame, columns: Sequence[str] = INDICATOR_FIELDS) -> DataFrame:
    """Keep rows with at least one non-NULL indicator (NaN counts as a value)."""
    return df.filter(F.coalesce(*[F.col(c) for c in columns]).isNotNull())


def encode_indicators(columns: Sequence[str] = INDICATOR_FIELDS) -> Column:
    """JSON text of the indicators with NULL fields left out."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "true"})


def fill_missing(df: DataFrame, columns: Sequence[str] = INDICATOR_FIELDS, default: float = 0.0) -> DataFrame:
    """A field missing from a message reads as `default`; NaN is kept (unlike fillna)."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(default)) for c in columns})
