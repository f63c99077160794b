"""Tests for roster portfolio optimization, validated against brute-force enumeration."""

import itertools
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from dugout.operators import portfolios
from dugout.operators.portfolios import (
    DiversityRules,
    shortlist_candidates,
    solve_portfolio,
    build_roster_portfolios,
)
from dugout.operators.rosters import RosterRules
from dugout.plans.lineups import SITE_RULES

SLOTS = {"P": 2, "C": 1, "OF": 1}


def make_candidate(
    player: int, slot: str, salary: int, points: float, club: str | None, pool: int = 0
) -> dict:
    return {
        "pool": pool,
        "player": player,
        "slot": slot,
        "salary": salary,
        "points": float(points),
        "club": club,
    }


def random_pool(rng: random.Random, pool: int = 0) -> list[dict]:
    clubs = rng.choices([*"aaabc", None], k=rng.randint(4, 12))
    players = [(rng.randint(1, 8), rng.randint(-4, 20) / 2, club) for club in clubs]
    slots = [rng.sample(list(SLOTS), rng.randint(1, 2)) for _ in players]
    return [
        make_candidate(player, slot, *attrs, pool)
        for player, attrs in enumerate(players)
        for slot in slots[player]
    ]


def is_valid_roster(roster, rules: RosterRules) -> bool:
    club_counts = Counter(
        row["club"] for row in roster if row["club"] and row["slot"] not in rules.exempt
    )
    return (
        Counter(row["slot"] for row in roster) == rules.slots
        and len({row["player"] for row in roster}) == rules.size
        and sum(row["salary"] for row in roster) <= rules.cap
        and max(club_counts.values(), default=0) <= rules.club_limit
    )


def group_into_rosters(rows) -> list[list[dict]]:
    rosters = defaultdict(list)
    for row in rows:
        rosters[row["roster_no"]].append(row)
    return [rosters[roster_no] for roster_no in range(1, len(rosters) + 1)]


def summarize_roster(roster) -> tuple[frozenset, float]:
    return frozenset(row["player"] for row in roster), sum(
        row["points"] for row in roster
    )


def assert_rosters_sequentially_optimal(
    rows, pool: list[dict], rules: RosterRules, diversity: DiversityRules
) -> None:
    feasible = {
        summarize_roster(roster)
        for roster in itertools.combinations(pool, rules.size)
        if is_valid_roster(roster, rules)
    }
    rosters = group_into_rosters(rows)
    use_counts = Counter()
    for roster in rosters:
        (players, points), best_points = summarize_roster(roster), max(
            points for _, points in feasible
        )
        assert is_valid_roster(roster, rules) and (players, points) in feasible
        assert points >= best_points - abs(best_points) * diversity.tolerance
        use_counts.update(players)
        at_limit = {
            player for player in use_counts if use_counts[player] >= diversity.max_uses
        }
        feasible = {
            other
            for other in feasible
            if len(other[0] - players) >= diversity.min_difference
            and not other[0] & at_limit
        }
    assert len(rosters) == diversity.rosters or not feasible


@pytest.mark.parametrize("first_width", [1, 4096])
def test_portfolio_is_sequentially_optimal_and_complete(monkeypatch, first_width):
    monkeypatch.setattr(portfolios, "_FIRST_WIDTH", first_width)
    rng = random.Random(first_width)
    for _ in range(120):
        monkeypatch.setattr(portfolios, "_BUDGET_STEPS", rng.choice([5, 1000]))
        pool = random_pool(rng)
        rules = RosterRules(SLOTS, 18, rng.randint(1, 3), rng.choice([(), ("P",)]))
        diversity = DiversityRules(
            rng.choice([1, 9, 40]),
            rng.randint(1, 3),
            rng.choice([0.3, 1]),
            rng.choice([0, 0, 0.05]),
        )
        result = solve_portfolio(
            pa.Table.from_pylist(pool), "player", rules, diversity
        ).to_pylist()
        assert_rosters_sequentially_optimal(result, pool, rules, diversity)


def test_shortlisting_preserves_optimality_when_one_club_dominates(spark):
    rng = random.Random(6)
    rules = RosterRules({"P": 2, "C": 1}, 16, 2)
    diversity = DiversityRules(2, 3, tolerance=0)
    stars = [
        make_candidate(player, "PPC"[player % 3], 5, 100 - player, "stars")
        for player in range(60)
    ]
    pools = [
        [
            *stars,
            make_candidate(60, "P", 5, 2, "a"),
            make_candidate(60, "C", 5, 2, "a"),
            make_candidate(61, "C", 5, 1, "b"),
        ]
    ]
    pools += [random_pool(rng, pool_id) for pool_id in range(1, 20)]
    candidates = spark.createDataFrame(
        pa.Table.from_pylist([row for pool in pools for row in pool])
    )
    assert (
        shortlist_candidates(candidates, ["pool"], "player", rules, diversity.rosters)
        .filter("pool = 0")
        .count()
        == 15
    )
    result = (
        build_roster_portfolios(candidates, ["pool"], "player", rules, diversity)
        .toArrow()
        .to_pylist()
    )
    for pool_id, pool in enumerate(pools):
        assert_rosters_sequentially_optimal(
            [row for row in result if row["pool"] == pool_id], pool, rules, diversity
        )


@pytest.mark.parametrize(
    ("clubs", "spread", "expected"),
    [
        (["stars", *range(30)], 1, 100),
        (["stars", "stars", "other"], 1, 100),
        (range(9), 0, 100),
        (["stars"], 1, 0),
    ],
)
def test_large_pools_with_dominant_club_ties_or_no_feasible_lineup(
    clubs, spread, expected
):
    rng = random.Random(8)
    rules = SITE_RULES["dk"]
    pool = []
    for player in range(3000):
        salary = rng.randrange(2000, 9000, 100)
        club = str(rng.choice(clubs))
        points = spread * (salary / 800 + rng.gauss(2, 1) + 4 * (club == "stars"))
        pool.append(
            make_candidate(
                player,
                rng.choices(list(rules.slots), rules.slots.values())[0],
                salary,
                points,
                club,
            )
        )
    rosters = group_into_rosters(
        solve_portfolio(
            pa.Table.from_pylist(pool), "player", rules, DiversityRules()
        ).to_pylist()
    )
    assert len(rosters) == expected and all(
        is_valid_roster(roster, rules) for roster in rosters
    )
    assert all(
        len(summarize_roster(a)[0] - summarize_roster(b)[0]) >= 3
        for a, b in itertools.combinations(rosters, 2)
    )


def test_solver_raises_when_optimality_cannot_be_proved(monkeypatch):
    monkeypatch.setattr(portfolios, "_FIRST_WIDTH", 2)
    monkeypatch.setattr(portfolios, "_GREATEST_WIDTH", 2)
    pool = pa.Table.from_pylist(
        [make_candidate(player, "P", 1, player, None) for player in range(9)]
    )
    with pytest.raises(ArithmeticError, match="could not be proved"):
        solve_portfolio(pool, "player", RosterRules({"P": 3}, 9), DiversityRules(3))
