"""Column expressions for reading the raw text and numbers of game rows.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and can be pushed around freely by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a game's schedule date: month/day/four-digit year, one or two digits
# for month and day, nothing else.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Text of a stored prediction day: day/month/four-digit year, two digits each.
DMY_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# A decimal number: optional sign, digits, optional fraction.
DECIMAL_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Over/under texts that mean "no line was published".
MISSING_LINE_TOKENS = ["", "NA", "NaN"]
# Value given to a missing over/under line before training.
DEFAULT_LINE = 45.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mdy_date(c) -> Column:
    """The date named by M/D/YYYY text, or null if it is not such a real day."""
    c = _col(c)
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, "M/d/yyyy"))


def mdy_date_strict(c) -> Column:
    """The date named by M/D/YYYY text; text that is not such a day fails the job.

    For pipelines that must stop on bad input instead of quarantining it.
    """
    c = _col(c)
    checked = F.when(c.isNull() | c.rlike(MDY_SHAPE), c).otherwise(
        F.raise_error(F.concat(F.lit("not a M/D/YYYY date: "), c)))
    parsed = F.try_to_date(checked, "M/d/yyyy")
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a calendar day: "), c)))


def mdy_problem(c) -> Column:
    """Why a schedule date cannot be read: null when it is a valid M/D/YYYY day."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit("missing"))
            .when(~c.rlike(MDY_SHAPE), F.lit("bad format"))
            .when(F.try_to_date(c, "M/d/yyyy").isNull(), F.lit("not a calendar day")))


def dmy_date(c) -> Column:
    """The date named by dd/mm/yyyy text, or null."""
    c = _col(c)
    return F.when(c.rlike(DMY_SHAPE), F.try_to_date(c, "dd/MM/yyyy"))


def nan_to_null(c) -> Column:
    """A double column with NaN turned into null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def line_is_missing(c) -> Column:
    """True when the over/under text means no line: null, '', 'NA' or 'NaN'."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_LINE_TOKENS)


def line_value(c) -> Column:
    """The over/under text as a number: blanks trimmed, decimal syntax only.

    Missing tokens and any other text ('45d', 'pk', a lone space) give null.
    ``try_cast`` alone would accept forms such as '45d', so the text is checked
    against the decimal pattern first.
    """
    c = _col(c)
    t = F.trim(c)
    return F.when(~line_is_missing(c) & t.rlike(DECIMAL_SHAPE), t.try_cast("double"))


def point_differential() -> Column:
    """Home score minus away score; null when either is missing."""
    return F.col("score_home") - F.col("score_away")


def home_win_label() -> Column:
    """1 when the home side outscored the visitor, else 0 (ties, unplayed)."""
    return F.when(point_differential() > 0, 1).otherwise(0).cast("int")


def result_class() -> Column:
    """'unplayed', 'home', 'away' or 'tie' from the two scores."""
    h, a = F.col("score_home"), F.col("score_away")
    return (F.when(h.isNull() | a.isNull(), F.lit("unplayed"))
            .when(h > a, F.lit("home"))
            .when(h < a, F.lit("away"))
            .otherwise(F.lit("tie")))


def is_played() -> Column:
    """Both scores are known."""
    return F.col("score_home").isNotNull() & F.col("score_away").isNotNull()


def season_period(c="schedule_season", width: int = 5) -> Column:
    """The season rounded down to a multiple of ``width`` (a five-season period)."""
    return (F.floor(_col(c) / F.lit(width)) * F.lit(width)).cast("int")


def empty_to_null(c) -> Column:
    """Exactly empty text becomes null; blanks and everything else are kept."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def utc_day(c) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(c))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_hour_start(c) -> Column:
    """The start of the UTC hour holding a timestamp."""
    seconds = F.unix_seconds(_col(c))
    return F.timestamp_seconds(F.floor(seconds / F.lit(3600)) * F.lit(3600))
