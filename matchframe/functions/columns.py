"""Column expressions shared by the jobs.  All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome classes in model order: home win, draw, away win.
CLASSES = ("H", "D", "A")

# Fixed-format day-first dates used by the results files.
DATE_FORMAT_LONG = "dd/MM/yyyy"
DATE_FORMAT_SHORT = "dd/MM/yy"

# Least probability used inside a logarithm when scoring forecasts.
PROB_FLOOR = 1e-15


def slug(name: Column) -> Column:
    """Lower case, spaces to underscores, apostrophes (U+0027) removed."""
    return F.translate(F.lower(name), " '", "_")


def match_id(date: Column, home: Column, away: Column) -> Column:
    """``yyyy-MM-dd_<home slug>_<away slug>``, home side first.

    ``concat`` (not ``concat_ws``) so a missing part gives a null id
    instead of a shorter one.
    """
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("_"),
                    slug(home), F.lit("_"), slug(away))


def day_first_date(text: Column) -> Column:
    """Parse ``dd/mm/yyyy`` or ``dd/mm/yy`` (two-digit years are 20yy).

    Returns null for empty or unparseable text instead of failing, so the
    caller can quarantine the line.
    """
    return F.coalesce(F.try_to_date(text, DATE_FORMAT_LONG),
                      F.try_to_date(text, DATE_FORMAT_SHORT))


def season_from_code(code: Column) -> Column:
    """Season code ``2223`` -> ``2022-2023``; null unless four digits."""
    return F.when(code.rlike(r"^[0-9]{4}$"),
                  F.concat(F.lit("20"), F.substring(code, 1, 2), F.lit("-20"),
                           F.substring(code, 3, 2)))


def season_to_code(season: Column) -> Column:
    """Season ``2022-2023`` -> code ``2223``."""
    return F.concat(F.substring(season, 3, 2), F.substring(season, 8, 2))


def clean_double(text: Column) -> Column:
    """Text to double; empty, non-numeric, NaN and infinite values are null."""
    value = text.try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def nan_to_null(value: Column) -> Column:
    """Turn a NaN double into null so aggregates skip it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def result_from_goals(home_goals: Column, away_goals: Column) -> Column:
    """H, D or A from the score; null when either side's goals are null."""
    return (F.when(home_goals > away_goals, "H")
             .when(home_goals < away_goals, "A")
             .when(home_goals == away_goals, "D"))


def overround_probabilities(home_odd: Column, draw_odd: Column,
                            away_odd: Column) -> dict[str, Column]:
    """Overround-normalised implied probabilities and the margin.

    All four values are null unless the three decimal odds are present and
    greater than 1.
    """
    priced = (home_odd > 1) & (draw_odd > 1) & (away_odd > 1)
    total = F.lit(1.0) / home_odd + F.lit(1.0) / draw_odd + F.lit(1.0) / away_odd
    return {
        "p_home": F.when(priced, (F.lit(1.0) / home_odd) / total),
        "p_draw": F.when(priced, (F.lit(1.0) / draw_odd) / total),
        "p_away": F.when(priced, (F.lit(1.0) / away_odd) / total),
        "overround": F.when(priced, total - F.lit(1.0)),
    }


def utc_epoch_seconds_of_local(ts_ntz: Column) -> Column:
    """Seconds since the epoch of a zone-less timestamp read as UTC.

    Independent of the session time zone.
    """
    return (F.unix_date(F.to_date(ts_ntz)).cast("long") * 86400
            + F.hour(ts_ntz) * 3600 + F.minute(ts_ntz) * 60
            + F.second(ts_ntz))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
