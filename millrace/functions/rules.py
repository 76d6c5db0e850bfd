"""Business rules as Spark expressions: fees, outcomes, codes and bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marginal commission tiers: (upper bound of the tier, rate). The last tier is open.
DEFAULT_FEE_TIERS = ((1000, "0.10"), (5000, "0.08"), (None, "0.06"))

# Playoff round names and their week numbers through the 2020 season; from
# 2021 on, with an 18-week regular season, each is one higher.
PLAYOFF_WEEKS = {"Wildcard": 18, "Division": 19, "Conference": 20, "Superbowl": 21}
LAST_SHORT_SEASON = 2020


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tiered_fee(amount, tiers=DEFAULT_FEE_TIERS) -> Column:
    """Marginal commission on a stake, rounded to a whole number halves away from zero.

    Each tier charges its rate on the part of the stake inside it. The first tier
    has no floor, so a negative stake pays the first rate on the whole stake.
    Computed in decimal so 105 gives exactly 10.5 and rounds to 11.
    """
    a = _c(amount).cast("decimal(20,0)")
    total = None
    lower = None
    for upper, rate in tiers:
        r = F.lit(rate).cast("decimal(6,4)")
        if lower is None:
            part = a if upper is None else F.least(a, F.lit(upper).cast("decimal(20,0)"))
        else:
            lo = F.lit(lower).cast("decimal(20,0)")
            top = a if upper is None else F.least(a, F.lit(upper).cast("decimal(20,0)"))
            part = F.greatest(top - lo, F.lit(0).cast("decimal(20,0)"))
        term = part * r
        total = term if total is None else total + term
        lower = upper
    # least/greatest skip nulls, so a missing stake must be caught explicitly.
    return F.when(a.isNotNull(), F.round(total, 0).cast("int"))


def total_outcome(home, away, line) -> Column:
    """``over`` when the total score is above the line, ``under`` below, else ``push``.

    A missing line (or score) is a ``push``.
    """
    total = _c(home) + _c(away)
    ln = _c(line)
    return F.when(total > ln, "over").when(total < ln, "under").otherwise("push")


def game_winner(home, away) -> Column:
    """``home``, ``away`` or ``push`` on the raw scores."""
    h, a = _c(home), _c(away)
    return F.when(h > a, "home").when(h < a, "away").otherwise("push")


def week_code(week, season, playoff_weeks: Mapping[str, int] = PLAYOFF_WEEKS,
              last_short_season: int = LAST_SHORT_SEASON) -> Column:
    """Two-character week code: playoff names become their week number (one
    later after ``last_short_season``); one-character weeks get a leading 0;
    anything else is kept as is."""
    w, s = _c(week), _c(season)
    expr = None
    for name, num in playoff_weeks.items():
        code = F.when(s <= last_short_season, F.lit(str(num))).otherwise(F.lit(str(num + 1)))
        expr = F.when(w == name, code) if expr is None else expr.when(w == name, code)
    return expr.when(F.length(w) == 1, F.concat(F.lit("0"), w)).otherwise(w)


def game_key(season, week, home_id, away_id) -> Column:
    """``<season><week code>-<home id>-<away id>``; any null part nulls the key."""
    return F.concat(
        _c(season).cast("string"), week_code(week, season), F.lit("-"), _c(home_id), F.lit("-"), _c(away_id)
    )


# Team ids renamed in keys of the given season: (old, new).
KEY_ALIASES = (("LVR", "LV"), ("JAX", "JAC"))


def alias_key(key, scope: str = "2023", aliases=KEY_ALIASES) -> Column:
    """In keys containing ``scope``, replace each old team id with its new one."""
    k = _c(key)
    out = k
    for old, new in aliases:
        out = F.replace(out, F.lit(old), F.lit(new))
    return F.when(k.contains(scope), out).otherwise(k)


def flag(cond: Column, yes, no) -> Column:
    """Two-way choice; a null condition takes the ``no`` value."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(yes)).otherwise(F.lit(no))


def case_map(col, cases: Mapping, default=0) -> Column:
    """Map whole values through ``cases`` (first match wins); others and null give ``default``."""
    c = _c(col)
    expr = None
    for value, out in cases.items():
        expr = F.when(c == value, F.lit(out)) if expr is None else expr.when(c == value, F.lit(out))
    return expr.otherwise(F.lit(default))


def bucketize(col, bounds: Sequence, labels: Sequence[str]) -> Column:
    """Band by exclusive upper bounds; the last label catches the rest. Null has no band."""
    c = _c(col)
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(c < bound, F.lit(label)) if expr is None else expr.when(c < bound, F.lit(label))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(labels[-1])))
