"""The nine funnel measures and the three rule sets that define them.

Every report sums the same nine per-record values:

================== ===========================================================
amt_all_rpt        request (requestmode 1) that reached node 1 or later
amt_eff_rpt        request that reached node 2 (valid) or later
amt_adr_rpt        request that reached node 3 (ad request)
amt_display        effective impression (requestmode 2)
amt_click          effective click (requestmode 3)
amt_in_compete     billable effective record taking part in an auction
amt_win_compete    billable effective record winning an auction with an order
amt_100perWinprice scaled win price of winning billable records
amt_100perAdpay    scaled ad payment of winning billable records
================== ===========================================================

The rule sets differ only in the last four measures:

* ``sql``: auctions are counted on every billable effective record; money is
  divided by 100.
* ``sql_bid``: as ``sql``, but taking part needs ``isbid = 1``.
* ``core``: as ``sql_bid``, but a win (and its money) also needs ``isbid <> 1``,
  and money is divided by 1000. A record that both bids and wins counts as a
  bid only.

Money is summed as ``decimal(38,10)`` so that totals are exact and do not depend
on row order or partitioning; partial sums can be merged again after a join.
Amounts that such a decimal can't hold, infinite ones among them, are summed as doubles beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_MEASURES = (
    "amt_all_rpt", "amt_eff_rpt", "amt_adr_rpt", "amt_display",
    "amt_click", "amt_in_compete", "amt_win_compete",
)
MONEY_MEASURES = ("amt_100perWinprice", "amt_100perAdpay")
MEASURES = COUNT_MEASURES + MONEY_MEASURES
# Partial sums behind the measures: money that the exact decimal can't hold has sums of its own.
PARTIAL_SUMS = MEASURES + tuple(f"{name}_other" for name in MONEY_MEASURES)

# Source column of each money measure.
_MONEY_SOURCES = {"amt_100perWinprice": "winprice", "amt_100perAdpay": "adpayment"}

RULE_SETS = ("sql", "sql_bid", "core")

_EXACT_MONEY = "decimal(38,10)"
_EXACT_BELOW = 1e15


@dataclass(frozen=True)
class _Rules:
    bid_needed_to_compete: bool
    win_excludes_bid: bool
    money_divisor: int


_RULES = {
    "sql": _Rules(bid_needed_to_compete=False, win_excludes_bid=False, money_divisor=100),
    "sql_bid": _Rules(bid_needed_to_compete=True, win_excludes_bid=False, money_divisor=100),
    "core": _Rules(bid_needed_to_compete=True, win_excludes_bid=True, money_divisor=1000),
}


def _rules(rules: str) -> _Rules:
    if rules not in _RULES:
        raise ValueError(f"unknown rule set {rules!r}; expected one of {RULE_SETS}")
    return _RULES[rules]


def _flag(name: str, value: int = 1) -> Column:
    return F.coalesce(F.col(name), F.lit(0)) == F.lit(value)


def _num(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def measure_conditions(rules: str) -> tuple[dict[str, Column], Column]:
    """Per-record conditions of the seven counts, and the money condition.

    Null numbers read as 0.
    """
    r = _rules(rules)
    request = _flag("requestmode", 1)
    node = _num("processnode")
    effective = _flag("iseffective")
    billable = effective & _flag("isbilling")
    bid = _flag("isbid")
    win = billable & _flag("iswin")
    if r.win_excludes_bid:
        win = win & ~bid
    compete = billable & bid if r.bid_needed_to_compete else billable
    counts = {
        "amt_all_rpt": request & (node >= 1),
        "amt_eff_rpt": request & (node >= 2),
        "amt_adr_rpt": request & (node == 3),
        "amt_display": _flag("requestmode", 2) & effective,
        "amt_click": _flag("requestmode", 3) & effective,
        "amt_in_compete": compete,
        "amt_win_compete": win & (_num("adorderid") != 0),
    }
    return counts, win


def record_measure_columns(rules: str) -> list[Column]:
    """The nine per-record values: 0/1 ints and the two scaled money amounts."""
    counts, money_when = measure_conditions(rules)
    divisor = float(_rules(rules).money_divisor)
    cols = [F.when(cond, 1).otherwise(0).alias(name) for name, cond in counts.items()]
    for name, source in _MONEY_SOURCES.items():
        amount = F.coalesce(F.col(source), F.lit(0.0)) / F.lit(divisor)
        cols.append(F.when(money_when, amount).otherwise(F.lit(0.0)).alias(name))
    return cols


def partial_measure_aggs(rules: str) -> list[Column]:
    """Aggregates giving mergeable partial sums: bigint counts, exact money sums."""
    counts, money_when = measure_conditions(rules)
    aggs = [F.sum(F.when(cond, 1).otherwise(0).cast("bigint")).alias(name) for name, cond in counts.items()]
    for name, source in _MONEY_SOURCES.items():
        exact = F.abs(F.col(source)) < F.lit(_EXACT_BELOW)
        aggs.append(F.sum(F.when(money_when & exact, F.col(source).try_cast(_EXACT_MONEY))).alias(name))
        aggs.append(F.sum(F.when(money_when & ~exact, F.col(source))).alias(f"{name}_other"))
    return aggs


def merge_measure_aggs() -> list[Column]:
    """Aggregates that merge partial sums produced by :func:`partial_measure_aggs`."""
    return [F.sum(name).alias(name) for name in PARTIAL_SUMS]


def finish_measure_columns(rules: str) -> list[Column]:
    """Turn partial sums into the reported measures (counts and scaled money)."""
    divisor = float(_rules(rules).money_divisor)
    cols = [F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in COUNT_MEASURES]
    for name in MONEY_MEASURES:
        total = F.coalesce(F.col(name).cast("double"), F.lit(0.0)) + F.coalesce(F.col(f"{name}_other"), F.lit(0.0))
        cols.append((total / F.lit(divisor)).alias(name))
    return cols
