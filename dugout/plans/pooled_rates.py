"""Recompute season rates from game logs by summing additive measures and deriving the rates from the totals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dugout.operators.casting import select_numeric_columns, filter_valid_dates
from dugout.operators.columns import aggregate_by, union_all
from dugout.operators.rows import filter_not_null
from dugout.operators.timeline import day_window_sql, prior_sum_sql
from dugout.operators.vectors import vector_sql
from dugout.plans.matrix_columns import PITCHING_SPLIT_STATS

# Tolerance for floating-point error when run values should sum to zero.
_EPSILON = 1e-9


@dataclass(frozen=True)
class PooledRateSpec:
    """SQL expressions for computing pooled rates from one type of game log."""

    # Additive measures: log columns that are summed directly, and derived expressions.
    counts: Sequence[str]
    derived: Mapping[str, str]
    # Maps each rate column to its weight (number of opportunities) in the weighted mean.
    weights: Mapping[str, str]
    # Rates computed from the summed measures.
    formulas: Mapping[str, str]

    def _amounts(self) -> dict[str, str]:
        """Return the per-log SQL expression for each additive measure."""
        measures = {**{name: name for name in self.counts}, **self.derived}
        for name, weight in self.weights.items():
            measures[f"{name}_sum"] = f"{name} * greatest({weight}, 0)"
            measures[f"{name}_chances"] = (
                f"if({name} IS NULL, 0, greatest({weight}, 0))"
            )
        return measures

    def rates(self) -> dict[str, str]:
        """Return the SQL expression for each rate in terms of the summed measure columns."""
        rates = {
            **{
                name: f"try_divide({name}_sum, {name}_chances)" for name in self.weights
            },
            **self.formulas,
        }
        # Add aliases for the batter season table, which spells ``w_*`` stats without the underscore.
        return rates | {
            name.replace("_", ""): sql
            for name, sql in rates.items()
            if name.startswith("w_")
        }

    def daily(self, logs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum the measures per key and ``game_date``, dropping null keys and invalid dates but counting duplicates."""
        group_keys = [*keys, "game_date"]
        numeric_logs = select_numeric_columns(
            filter_valid_dates(filter_not_null(logs, *keys)),
            group_keys,
            [*self.counts, *self.weights],
        )
        return aggregate_by(
            numeric_logs,
            group_keys,
            **{name: f"sum({sql})" for name, sql in self._amounts().items()},
        )

    def before(
        self,
        target_dates: DataFrame,
        daily_totals: DataFrame,
        keys: Sequence[str],
        stats: Sequence[str],
    ) -> DataFrame:
        """Compute the ``rates`` vector over strictly earlier logs for each key and ``game_date`` in ``target_dates``.

        ``daily_totals`` has at most one row per key and date, so window size is bounded by the number of dates.
        """
        target_rows = (
            filter_not_null(target_dates, *keys)
            .select(*keys, "game_date")
            .distinct()
            .selectExpr("*", "true AS is_wanted")
        )
        prior_sum_exprs = [
            f"{prior_sum_sql(name, keys, 'game_date')} AS {name}"
            for name in self._amounts()
        ]
        prior_totals = (
            union_all([target_rows, daily_totals])
            .selectExpr(*keys, "game_date", "is_wanted", *prior_sum_exprs)
            .filter("is_wanted")
        )
        return prior_totals.selectExpr(
            *keys, "game_date", f"{self._vector(stats)} AS rates"
        )

    def _vector(self, stats: Sequence[str]) -> str:
        return f"transform({vector_sql(map(self.rates().get, stats))}, rate -> if(abs(rate) <= {_EPSILON}, 0, rate))"

    def events(self, logs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each log's keys, ``game_date`` and a ``log`` struct of its stats, dropping null keys and invalid dates."""
        key_columns = [*keys, "game_date"]
        stat_columns = [*self.counts, *self.weights]
        numeric_logs = select_numeric_columns(
            filter_valid_dates(filter_not_null(logs, *keys)), key_columns, stat_columns
        )
        return numeric_logs.selectExpr(
            *key_columns, f"struct({', '.join(stat_columns)}) AS log"
        )

    def sum_days(self, timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replace the timeline's ``events`` with daily totals, stored in ``amounts`` on the first row per key and date."""
        passthrough_columns = timeline.drop("log").columns
        same_day_window = day_window_sql(keys, "game_date", first="CURRENT ROW")
        ordered_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY game_date)"
        sum_exprs = ", ".join(
            f"sum({sql}) {same_day_window} AS {name}"
            for name, sql in self._amounts().items()
        )
        amounts_expr = f"if(row_number() {ordered_window} = rank() {ordered_window}, struct({sum_exprs}), NULL) AS amounts"
        flattened = timeline.filter("fact IS NOT NULL OR log IS NOT NULL").selectExpr(
            *passthrough_columns, "log.*"
        )
        return flattened.selectExpr(*passthrough_columns, amounts_expr).filter(
            "fact IS NOT NULL OR amounts IS NOT NULL"
        )

    def with_rates(
        self,
        timeline: DataFrame,
        keys: Sequence[str],
        stats: Sequence[str],
        output_column: str,
        day_condition: str = "true",
        fact_condition: str = "fact IS NOT NULL",
    ) -> DataFrame:
        """Add ``output_column``, a vector of rates over strictly earlier days, to the result of ``sum_days``.

        The SQL ``day_condition`` selects the days to include, and ``fact_condition`` selects the rows that get a vector.
        """
        passthrough_columns = timeline.columns
        measures = self._amounts()
        daily_exprs = [
            f"if({day_condition}, amounts.{measure}, NULL) AS {measure}"
            for measure in measures
        ]
        prior_sum_exprs = [
            f"{prior_sum_sql(measure, keys, 'game_date')} AS {measure}"
            for measure in measures
        ]
        prior_totals = timeline.selectExpr(
            *passthrough_columns, *daily_exprs
        ).selectExpr(*passthrough_columns, *prior_sum_exprs)
        return prior_totals.selectExpr(
            *passthrough_columns,
            f"if({fact_condition}, {self._vector(stats)}, NULL) AS {output_column}",
        )


_BATTED_BALL_RATES = PITCHING_SPLIT_STATS[PITCHING_SPLIT_STATS.index("ld_perc") :]
_NON_CONTACT_PA = "(coalesce(so, 0) + coalesce(bb, 0) + coalesce(hbp, 0))"
_RUN_VALUES = ("w_rc", "w_raa")

BATTING = PooledRateSpec(
    counts=("pa", "ab", "h", "bb", "so", "hbp", "sf", *_RUN_VALUES),
    derived={f"{name}_logs": f"int({name} IS NOT NULL)" for name in _RUN_VALUES},
    weights={
        "w_oba": "pa",
        "wrc_plus": "pa",
        **dict.fromkeys(_BATTED_BALL_RATES, f"pa - {_NON_CONTACT_PA}"),
    },
    formulas={
        **{name: f"if({name}_logs > 0, {name}, NULL)" for name in _RUN_VALUES},
        "bb_perc": "try_divide(100 * bb, pa)",
        "k_perc": "try_divide(100 * so, pa)",
        "bb_k": "try_divide(bb, so)",
        "obp": "try_divide(h + bb + hbp, ab + bb + hbp + sf)",
    },
)

# In innings-pitched notation, the decimal digit counts thirds: 13.2 means 13 2/3 innings.
_INNINGS = "(floor(ip) + (ip - floor(ip)) * 10 / 3)"

PITCHING = PooledRateSpec(
    counts=("ip", "tbf", "h", "hr", "bb", "so", "hbp"),
    derived={"innings": _INNINGS},
    weights={
        **dict.fromkeys(("obp", "w_oba"), "tbf"),
        **dict.fromkeys(("fip", "x_fip"), _INNINGS),
        **dict.fromkeys(_BATTED_BALL_RATES, f"tbf - {_NON_CONTACT_PA}"),
    },
    formulas={
        "bb_perc": "try_divide(100 * bb, tbf)",
        "k_perc": "try_divide(100 * so, tbf)",
        "k_bb_perc": "try_divide(100 * (so - bb), tbf)",
        "k_bb": "try_divide(so, bb)",
        "k_9": "try_divide(9 * so, innings)",
        "bb_9": "try_divide(9 * bb, innings)",
        "hr_9": "try_divide(9 * hr, innings)",
        "whip": "try_divide(bb + h, innings)",
    },
)
