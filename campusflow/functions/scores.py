"""Score arithmetic: the stored 40/60 total, grade points and score validation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_TYPE = "decimal(5,2)"
USUAL_WEIGHT = Decimal("0.4")
FINAL_WEIGHT = Decimal("0.6")
PASS_MARK = 60
# Grade points by total score: (lower bound, points), checked from the top.
GRADE_POINTS = [(90, Decimal("4.0")), (80, Decimal("3.0")), (70, Decimal("2.0")),
                (60, Decimal("1.0"))]
# A JSON number, or the text of one: optional sign, digits with an optional fraction, optional
# exponent, spaces around allowed. Rejects NaN, infinity and suffixes such as '5d'.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blend_total(usual, final) -> Column:
    """usual*0.4 + final*0.6 stored to cents (half up) when both parts exist, else null.

    Decimal literals keep the arithmetic exact; a float weight would turn it into a double.
    """
    u, f = _col(usual), _col(final)
    blend = (u * F.lit(USUAL_WEIGHT) + f * F.lit(FINAL_WEIGHT)).cast(SCORE_TYPE)
    return F.when(u.isNotNull() & f.isNotNull(), blend).cast(SCORE_TYPE)


def grade_points(total) -> Column:
    """4.0 / 3.0 / 2.0 / 1.0 at 90 / 80 / 70 / 60 and above, anything else (null too) 0.0."""
    t = _col(total)
    expr = None
    for bound, points in GRADE_POINTS:
        cond = t >= F.lit(bound)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(Decimal("0.0"))).cast("decimal(2,1)")


def is_number_text(text) -> Column:
    """True when ``text`` is a finite number written as JSON or as a numeric string."""
    return _col(text).rlike(NUMBER_TEXT)


def valid_score_text(text) -> Column:
    """Null/absent is valid; otherwise it must be a finite number in 0..100."""
    t = _col(text)
    v = F.trim(t).try_cast("double")
    return t.isNull() | (is_number_text(t) & v.between(0, 100))


def score_from_text(text) -> Column:
    """A valid score text as decimal(5,2), rounded half up to cents."""
    t = _col(text)
    return F.trim(t).try_cast("decimal(38,10)").cast(SCORE_TYPE)
