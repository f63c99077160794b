"""Build a diverse portfolio of high-scoring rosters for each player pool.

Each roster is optimal, within a given tolerance, among those that differ enough from all earlier rosters. Spark
reduces a pool of any size to a bounded shortlist that provably contains such rosters. A task then finds them by
branch and bound with a limited beam width: it fills one roster spot at a time and keeps the partial rosters with
the highest upper bounds. The highest pruned bound caps the score of every unexplored roster, so the search can
tell which results are within tolerance, and widens the beam when it needs more.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from dugout.layouts import to_ddl
from dugout.operators.ranking import top_n_per_key
from dugout.operators.rosters import RosterRules, prune_dominated_players
from dugout.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Initial and maximum beam width (the number of partial rosters that a search keeps).
_FIRST_WIDTH, _GREATEST_WIDTH = 2**12, 2**22

# Maximum number of salary steps in the upper-bound tables.
_BUDGET_STEPS = 1000

# Maximum random jitter added to points, so that ties between players break differently in each search.
_JITTER = 1e-9


@dataclass(frozen=True)
class DiversityRules:
    """Diversification constraints for a portfolio of rosters."""

    rosters: int = 100
    # Minimum number of players by which a roster must differ from each earlier roster.
    min_difference: int = 3
    # Maximum fraction of the rosters that may include the same player.
    max_exposure: float = 1.0
    # Maximum relative optimality gap between a roster and the best feasible alternative.
    tolerance: float = 0.005

    @property
    def max_uses(self) -> int:
        return max(1, int(self.max_exposure * self.rosters))


class _Entries(NamedTuple):
    """Player-slot pairs as parallel arrays. Player and club ids start at 0; club -1 is exempt from club limits."""

    player: np.ndarray
    club: np.ndarray
    slot: np.ndarray
    salary: np.ndarray
    points: np.ndarray


class _BranchAndBoundSearch:
    """A single branch-and-bound pass over the ``eligible`` entries, keeping at most ``width`` partial rosters.

    ``picks`` holds the entry indices of each roster found and ``totals`` its points. ``missed`` is an upper bound on
    the score of any other feasible roster. Bounds account for the limit of ``tracked_club`` only; ``refusals`` counts
    the rejections caused by each club's limit.
    """

    def __init__(
        self,
        entries: _Entries,
        eligible: np.ndarray,
        rules: RosterRules,
        tracked_club: int,
        width: int,
        tolerance: float,
    ):
        self._entries = entries
        self._rules = rules
        self._width = width
        self._slack = tolerance
        self._unit = max(int(np.gcd.reduce(entries.salary)), rules.cap // _BUDGET_STEPS)
        self._is_watched = (
            (entries.club == tracked_club) & (entries.club >= 0)
        ).astype(np.int64)
        self.picks = np.empty((1, 0), np.int32)
        self.totals = np.zeros(1)
        self._money = np.array([rules.cap])
        self._room = np.array([rules.club_limit])
        self.missed, self.refusals = -np.inf, Counter()

        # Bounds are loosest within slots that have several spots, so fill those first, while the beam is small.
        slots = sorted(rules.slots, key=rules.slots.get, reverse=True)
        groups = [
            (np.flatnonzero(eligible & (entries.slot == slot)), rules.slots[slot])
            for slot in slots
        ]
        spots = [
            (slot_entries, spot > 0)
            for slot_entries, num_spots in groups
            for spot in range(num_spots)
        ]
        for (slot_entries, is_repeat), remaining_bounds in zip(
            spots, self._bounds(groups)[1:], strict=True
        ):
            self._fill_place(slot_entries, is_repeat, remaining_bounds)

    def _bounds(self, groups: Sequence[tuple[np.ndarray, int]]) -> list[np.ndarray]:
        """Return upper bounds on the points from each spot onward, indexed by tracked-club capacity and budget."""
        costs = self._entries.salary // self._unit
        points = self._entries.points
        bounds = [
            np.zeros((self._rules.club_limit + 1, self._rules.cap // self._unit + 1))
        ]
        for indices, num_spots in reversed(groups):
            table = np.stack(
                [bounds[0], *[np.full_like(bounds[0], -np.inf)] * num_spots]
            )
            for tracked in (0, 1):
                for entry in prune_dominated_players(
                    indices[self._is_watched[indices] == tracked],
                    costs,
                    points,
                    num_spots,
                ):
                    with_entry = (
                        table[:-1, : -tracked or None, : -costs[entry] or None]
                        + points[entry]
                    )
                    current = table[1:, tracked:, costs[entry] :]
                    np.maximum(current, with_entry, out=current)
            bounds[:0] = table[:0:-1]
        return bounds

    def _by_promise(
        self, own: np.ndarray, remaining_bounds: np.ndarray
    ) -> list[tuple[float, int]]:
        """Return ``(upper bound, entry)`` for each of the slot's entries in ``own``, highest bound first."""
        best_totals = np.full_like(remaining_bounds, -np.inf)
        np.maximum.at(best_totals, (self._room, self._money // self._unit), self.totals)

        @cache
        def bound_other_spots(tracked: int, cost: int) -> float:
            return (
                best_totals[tracked:, cost:]
                + remaining_bounds[: -tracked or None, : -cost or None]
            ).max()

        costs = self._entries.salary // self._unit
        points = self._entries.points
        return sorted(
            (
                (points[i] + bound_other_spots(self._is_watched[i], costs[i]), i)
                for i in own
            ),
            reverse=True,
        )

    def _takers(
        self, entry: int, is_repeat: bool, remaining_bounds: np.ndarray, least: float
    ) -> np.ndarray:
        """Return feasible extensions by ``entry`` with a bound above ``least``, as rows of parent, entry and bound."""
        player, club, _, salary, points = self._entries
        parents = np.flatnonzero(
            (self._money >= salary[entry]) & (self._room >= self._is_watched[entry])
        )
        next_state = (
            self._room[parents] - self._is_watched[entry],
            (self._money[parents] - salary[entry]) // self._unit,
        )
        bounds = self.totals[parents] + points[entry] + remaining_bounds[next_state]
        parents = parents[bounds > least]
        bounds = bounds[bounds > least]
        picks = self.picks[parents]
        is_new = ~(player[picks] == player[entry]).any(axis=1) & (
            picks[:, -1] < entry if is_repeat else True
        )
        is_club_full = (club[entry] >= 0) & (
            (club[picks] == club[entry]).sum(axis=1) >= self._rules.club_limit
        )
        self.refusals[club[entry]] += np.count_nonzero(is_club_full)
        return np.stack([parents, np.full(len(parents), entry), bounds])[
            :, is_new & ~is_club_full
        ]

    def _fill_place(
        self, own: np.ndarray, is_repeat: bool, remaining_bounds: np.ndarray
    ) -> None:
        beam = np.empty((3, 0))
        threshold = self.good_enough()
        for upper_bound, entry in self._by_promise(own, remaining_bounds):
            if upper_bound <= threshold:
                break
            beam = np.hstack(
                [beam, self._takers(entry, is_repeat, remaining_bounds, threshold)]
            )
            if beam.shape[1] > self._width:
                order = np.argpartition(-beam[2], self._width)
                beam, threshold = (
                    beam[:, order[: self._width]],
                    beam[2, order[self._width]],
                )
                self.missed = max(self.missed, threshold)
        parents, new_entries = beam[:2].astype(np.int32)
        self.picks = np.column_stack([self.picks[parents], new_entries])
        self.totals = self.totals[parents] + self._entries.points[new_entries]
        self._money = self._money[parents] - self._entries.salary[new_entries]
        self._room = self._room[parents] - self._is_watched[new_entries]

    def good_enough(self) -> float:
        """Return the score above which a roster is within tolerance of every pruned roster."""
        return (
            self.missed * (1 - np.sign(self.missed) * self._slack)
            - _JITTER * self._rules.size
        )


def _generate_rosters(
    entries: _Entries, rules: RosterRules, diversity: DiversityRules
) -> Iterator[np.ndarray]:
    """Yield each roster's entry indices until the portfolio is full or no feasible roster remains."""
    usage_counts = np.zeros(entries.player.max() + 1, np.int64)
    accepted = []
    tracked_club = -1
    width = _FIRST_WIDTH
    rng = np.random.default_rng(0)

    def filter_compatible(picks: np.ndarray, roster: np.ndarray) -> np.ndarray:
        players = entries.player[picks]
        is_diverse = (
            np.isin(players, entries.player[roster], invert=True).sum(axis=1)
            >= diversity.min_difference
        )
        return picks[
            is_diverse & (usage_counts[players] < diversity.max_uses).all(axis=1)
        ]

    while width <= _GREATEST_WIDTH:
        eligible = usage_counts[entries.player] < diversity.max_uses
        jittered = entries._replace(
            points=entries.points + rng.uniform(0, _JITTER, len(eligible))
        )
        search = _BranchAndBoundSearch(
            jittered, eligible, rules, tracked_club, width, diversity.tolerance
        )
        score_order = np.argsort(-search.totals)
        picks = search.picks[
            score_order[search.totals[score_order] > search.good_enough()]
        ]
        for roster in accepted:
            picks = filter_compatible(picks, roster)
        while len(picks) and len(accepted) < diversity.rosters:
            accepted.append(roster := picks[0])
            usage_counts[entries.player[roster]] += 1
            picks = filter_compatible(picks[1:], roster)
            yield roster
        if len(accepted) == diversity.rosters or search.missed == -np.inf:
            return
        if np.array_equal(eligible, usage_counts[entries.player] < diversity.max_uses):
            width *= 4
        if tracked_club < 0 and search.refusals.total():
            ((tracked_club, _),) = search.refusals.most_common(1)
    raise ArithmeticError(
        f"Roster {len(accepted) + 1} could not be proved within a tolerance of {diversity.tolerance}"
    )


def solve_portfolio(
    shortlist: pa.Table, player: str, rules: RosterRules, diversity: DiversityRules
) -> pa.Table:
    """Return the rows of one pool's rosters, numbered from 1 in ``roster_no``."""
    shortlist = shortlist.sort_by(
        [(player, "ascending"), ("slot", "ascending")]
    ).combine_chunks()
    players, clubs = (
        shortlist[name].chunk(0).dictionary_encode().indices.fill_null(-1)
        for name in (player, "club")
    )
    slots, salaries, points = (
        shortlist[name].to_numpy() for name in ("slot", "salary", "points")
    )
    entries = _Entries(
        players.to_numpy(),
        np.where(np.isin(slots, rules.exempt), -1, clubs),
        slots,
        salaries,
        points,
    )
    rows = np.array(
        list(_generate_rosters(entries, rules, diversity)), np.int64
    ).ravel()
    return shortlist.take(rows).append_column(
        "roster_no", pa.array(np.arange(len(rows)) // rules.size + 1, pa.int32())
    )


def shortlist_candidates(
    candidates: DataFrame,
    pool: Sequence[str],
    player: str,
    rules: RosterRules,
    num_rosters: int,
) -> DataFrame:
    """Keep enough of the top candidates per slot and salary to build ``num_rosters`` rosters.

    The portfolio has ``num_rosters * size`` spots in total, so a player ranked below that many teammates can always
    be replaced by an unused one. The same holds across clubs, after excluding clubs at their limit on a roster.
    """
    group_keys = [*pool, "slot", "salary"]
    order = [desc("points"), player]
    total_spots = num_rosters * rules.size
    affordable = candidates.filter(
        col("slot").isin(*rules.slots) & (col("salary") <= rules.cap)
    )
    top_per_club = top_n_per_key(affordable, [*group_keys, "club"], order, total_spots)
    max_full_clubs = (rules.size - 1) // rules.club_limit
    return top_n_per_key(
        top_per_club, group_keys, order, total_spots * (max_full_clubs + 1)
    ).drop("place")


def build_roster_portfolios(
    candidates: DataFrame,
    pool: Sequence[str],
    player: str,
    rules: RosterRules,
    diversity: DiversityRules,
) -> DataFrame:
    """Return the rows of each ``pool``'s rosters, numbered from 1 in ``roster_no``.

    A pool gets fewer rosters than requested only if no more are feasible.

    Each candidate is a ``player`` at one ``slot``, with a ``club``, a positive integer ``salary`` and finite
    ``points``. A player may be listed at several slots, and a null club is exempt from the club limit.
    """
    if min(diversity.rosters, diversity.min_difference) < 1:
        raise ValueError(
            "A portfolio needs at least one roster, and its rosters must differ"
        )
    grouped = shortlist_candidates(
        candidates, pool, player, rules, diversity.rosters
    ).groupBy(*pool)
    schema = to_ddl({**dict(candidates.dtypes), "roster_no": "int"})
    return grouped.applyInArrow(
        lambda shortlist: solve_portfolio(shortlist, player, rules, diversity), schema
    )
