"""Counting and money rules of the four reports, as column expressions.

Media requests and buying-platform calls are classified by ``status``;
impressions and clicks by ``invalid`` (never by their own ``status``).
Every counter is a 0/1 long so that a report is a plain ``sum``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Status codes of bid outcomes.
BID = 200
ERROR_STATUSES = (400, 500)
TIMEOUT = 408

# Click money is scaled by this factor; impression money is not.
CLICK_MONEY_FACTOR = 1000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast(T.LongType())


def media_outcome(status="status") -> dict[str, Column]:
    """``reqs, bids, errs`` of one publisher request: 200 bid, 400/500 error, anything else a plain request."""
    s = _col(status)
    return {
        "reqs": F.lit(1).cast(T.LongType()),
        "bids": _flag(s == BID),
        "errs": _flag(s.isin(*ERROR_STATUSES)),
    }


def dsp_outcome(status="status", winner="winner") -> dict[str, Column]:
    """``reqs, bids, wins, timeouts, errs`` of one call; a win needs status 200 and ``winner > 0``."""
    s, w = _col(status), _col(winner)
    return {
        "reqs": F.lit(1).cast(T.LongType()),
        "bids": _flag(s == BID),
        "wins": _flag((s == BID) & (w > 0)),
        "timeouts": _flag(s == TIMEOUT),
        "errs": _flag(s.isin(*ERROR_STATUSES)),
    }


def tracker_outcome(
    invalid="invalid", income="income", cost="cost", click: bool = False
) -> dict[str, Column]:
    """``imps, clks, vimps, vclks, income, cost`` of one impression or click.

    ``invalid`` 0 counts the event as valid and adds its money; a positive code
    counts it only; a negative code adds nothing (the key still appears).
    Click money is multiplied by 1000 after widening to 64 bits.
    """
    inv = _col(invalid)
    count = _flag(inv >= 0)
    valid = _flag(inv == 0)
    zero = F.lit(0).cast(T.LongType())

    def money(c):
        m = _col(c).cast(T.LongType())
        if click:
            m = m * F.lit(CLICK_MONEY_FACTOR).cast(T.LongType())
        return F.when(inv == 0, m).otherwise(zero)

    return {
        "imps": zero if click else count,
        "clks": count if click else zero,
        "vimps": zero if click else valid,
        "vclks": valid if click else zero,
        "income": money(income),
        "cost": money(cost),
    }
