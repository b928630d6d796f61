"""RFM segment labels.

The rules below are tried in order and the first match wins; anything left
is the default label.  Each rule gives inclusive (low, high) bounds for the
recency, frequency and monetary scores.  ``rfm_total`` plays no part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (label, r_score bounds, f_score bounds, m_score bounds), first match wins.
SEGMENT_RULES: tuple[tuple[str, tuple[int, int], tuple[int, int], tuple[int, int]], ...] = (
    ("Champion", (4, 5), (4, 5), (4, 5)),
    ("New / Promising", (4, 5), (1, 2), (1, 5)),
    ("At Risk (high value)", (1, 2), (4, 5), (4, 5)),
    ("Lost", (1, 2), (1, 2), (1, 5)),
)
DEFAULT_SEGMENT = "Regular"

SEGMENT_NAMES = tuple(rule[0] for rule in SEGMENT_RULES) + (DEFAULT_SEGMENT,)


def _within(score: Column, bounds: tuple[int, int], full: tuple[int, int]) -> Column | None:
    low, high = bounds
    parts = []
    if low > full[0]:
        parts.append(score >= low)
    if high < full[1]:
        parts.append(score <= high)
    if not parts:
        return None
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


def segment_label(r: Column | str, f: Column | str, m: Column | str,
                  rules: Sequence = SEGMENT_RULES, default: str = DEFAULT_SEGMENT,
                  buckets: int = 5) -> Column:
    """The label of a score triple as one ``CASE WHEN`` expression."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (r, f, m)]
    full = (1, buckets)
    expr = None
    for label, *bounds in rules:
        conds = [c for c in (_within(s, b, full) for s, b in zip(cols, bounds)) if c is not None]
        cond = F.lit(True)
        for c in conds:
            cond = cond & c
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def label_of_triple(r: int, f: int, m: int, rules: Sequence = SEGMENT_RULES,
                    default: str = DEFAULT_SEGMENT) -> str:
    """The same rules for plain integers, for documentation and tests."""
    for label, (rl, rh), (fl, fh), (ml, mh) in rules:
        if rl <= r <= rh and fl <= f <= fh and ml <= m <= mh:
            return label
    return default
