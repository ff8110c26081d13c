"""Match features: home form minus away form, read on the match date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.checks import LeakageError, fail_if_any
from matchframe.operators.form import check_window, team_form
from matchframe.operators.reconcile import MATCH_COLUMNS, Reconciled, reconcile
from matchframe.session import materialize


def feature_name(window: int) -> str:
    return f"xg_diff_{window}"


def multi_form(team_xg: DataFrame, windows: tuple[int, ...]) -> DataFrame:
    """team_xg with lagged form and audit columns for several windows.

    All windows share one partitioning and ordering, so Spark evaluates them
    in a single Window operator after one shuffle by team.
    """
    out = team_xg
    for w in windows:
        out = team_form(out, check_window(w), name=f"form_{w}").withColumnsRenamed(
            {"_src_n": f"_src_n_{w}", "_src_last": f"_src_last_{w}"})
    return out


@dataclass
class Features:
    """Matches with rolling features and the audit reports."""

    reconciled: Reconciled
    team_rows: DataFrame
    windows: tuple[int, ...]

    @property
    def joined(self) -> DataFrame:
        out = self.reconciled.joined
        for w in self.windows:
            out = out.withColumn(feature_name(w),
                                 F.col(f"home_form_{w}") - F.col(f"away_form_{w}"))
        return out

    @property
    def features(self) -> DataFrame:
        """Match columns plus one ``xg_diff_<w>`` column per window."""
        return self.joined.select(*MATCH_COLUMNS, *[feature_name(w) for w in self.windows])

    @property
    def leakage(self) -> DataFrame:
        """Sides whose non-null feature lacks a source row or used one dated
        on or after the match."""
        bad = None
        for w in self.windows:
            for side in ("home", "away"):
                cond = (F.col(feature_name(w)).isNotNull()
                        & ((F.coalesce(F.col(f"{side}__src_n_{w}"), F.lit(0)) == 0)
                           | (F.col(f"{side}__src_last_{w}") >= F.col("date"))))
                bad = cond if bad is None else bad | cond
        return self.joined.where(bad).select("match_id", "date", "home_team", "away_team")

    @property
    def repeated_team_dates(self) -> DataFrame:
        """Teams with two or more team_xg rows on one date."""
        return (self.team_rows.groupBy("team", "date").count()
                .where(F.col("count") > 1).withColumnRenamed("count", "rows"))

    def check(self) -> None:
        """Strict mode: reconciliation reports, repeated dates and leakage."""
        self.reconciled.check()
        fail_if_any(self.repeated_team_dates, "teams with two team_xg rows on one date")
        fail_if_any(self.leakage, "features using rows not strictly earlier than the match",
                    LeakageError)


def rolling_features(results: DataFrame, aliases: DataFrame, team_xg: DataFrame,
                     windows: tuple[int, ...] = (5,)) -> Features:
    """Reconcile results with team form rows and derive the features.

    Form is computed once and written to the checkpoint folder; both sides of
    the matches read it from there.
    """
    formed = materialize(multi_form(team_xg, windows))
    extra = [c for w in windows for c in (f"form_{w}", f"_src_n_{w}", f"_src_last_{w}")]
    return Features(reconcile(results, aliases, formed, extra), team_xg, tuple(windows))
