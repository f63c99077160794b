"""Build the optimal roster under a salary cap for each of many player pools.

Spark prunes each pool to the players who could be on an optimal roster, and a task then solves that shortlist exactly.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from dugout.functions.core import map_codes
from dugout.layouts import to_ddl
from dugout.operators.ranking import top_n_per_key
from dugout.workspace import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class RosterRules:
    """Roster constraints: the number of players required per position, and the salary cap."""

    slots: Mapping[str, int]
    cap: int
    # Maximum number of players from one club, excluding those in exempt slots. Enforced only for portfolios.
    max_per_club: int | None = None
    exempt: Sequence[str] = ()

    @property
    def club_limit(self) -> int:
        return self.max_per_club or self.size

    @property
    def size(self) -> int:
        return sum(self.slots.values())


def prune_dominated_players(
    players: np.ndarray, costs: np.ndarray, points: np.ndarray, num_spots: int
) -> Iterator[int]:
    """Yield the players dominated by fewer than ``num_spots`` others that cost no more and score at least as much."""
    top_points: list[float] = []
    for player in players[np.lexsort((-points[players], costs[players]))]:
        if len(top_points) < num_spots:
            heapq.heappush(top_points, points[player])
        elif points[player] > top_points[0]:
            heapq.heapreplace(top_points, points[player])
        else:
            continue
        yield player


def solve_roster(
    positions: np.ndarray, salaries: np.ndarray, points: np.ndarray, rules: RosterRules
) -> np.ndarray:
    """Solve a knapsack over total salary. Return an optimal roster's row indices, or an empty array if infeasible."""
    salary_unit = np.gcd.reduce(salaries)
    costs = salaries // salary_unit
    num_budgets = rules.cap // salary_unit + 1
    roster_size = sum(rules.slots.values())
    # DP tables indexed by number of filled spots and exact cost: the maximum points, and the players selected.
    best_points = np.full((roster_size + 1, num_budgets), -np.inf)
    best_points[0, 0] = 0
    picks = np.zeros((roster_size + 1, num_budgets, roster_size), dtype=np.int32)
    num_filled = 0
    for position, num_spots in rules.slots.items():
        for player in prune_dominated_players(
            np.flatnonzero(positions == position), costs, points, num_spots
        ):
            cost = costs[player]
            for spot in reversed(range(num_filled, num_filled + num_spots)):
                with_player = best_points[spot, : num_budgets - cost] + points[player]
                improved = np.flatnonzero(with_player > best_points[spot + 1, cost:])
                best_points[spot + 1, improved + cost] = with_player[improved]
                picks[spot + 1, improved + cost] = picks[spot, improved]
                picks[spot + 1, improved + cost, spot] = player
        num_filled += num_spots
    return (
        picks[roster_size, best_points[roster_size].argmax()]
        if best_points[roster_size].max() > -np.inf
        else np.empty(0, dtype=np.int32)
    )


def build_optimal_rosters(
    candidates: DataFrame, pool: Sequence[str], player: str, rules: RosterRules
) -> DataFrame:
    """Return the rows of a highest-scoring roster for each ``pool`` that has a feasible one.

    Each player appears once per pool, with ``position``, a positive integer ``salary`` and ``points``. Only the top
    few players per position and salary can be selected, so the rows per task are bounded regardless of pool size.
    """

    def solve_pool(players: pa.Table) -> pa.Table:
        players = players.sort_by(player)
        columns = [
            players[name].to_numpy() for name in ("position", "salary", "points")
        ]
        return players.take(solve_roster(*columns, rules))

    num_spots = map_codes(
        "position", {position: str(count) for position, count in rules.slots.items()}
    ).cast("int")
    affordable = candidates.filter(f"salary <= {rules.cap}").filter(
        num_spots.isNotNull()
    )
    group_keys = [*pool, "position", "salary"]
    order = [desc("points"), player]
    shortlists = top_n_per_key(
        affordable, group_keys, order, max(rules.slots.values())
    ).filter(col("place") <= num_spots)
    # The shortlists are small but slow to solve, so repartition to stop Spark from coalescing them into one task.
    repartitioned = shortlists.drop("place").repartition(
        candidates.sparkSession.sparkContext.defaultParallelism, *pool
    )
    return repartitioned.groupBy(*pool).applyInArrow(
        solve_pool, to_ddl(dict(candidates.dtypes))
    )
