"""The 140 columns of the batter matrix, in order: 7 identifier columns, 122 features and 11 targets."""

from dugout.functions.baseball import BOX_SCORE_COLUMNS

ID_COLUMNS = (
    "name_first_last",
    "team",
    "game_date",
    "dk_pos",
    "fd_pos",
    "dk_salary",
    "fd_salary",
)

# Statistics selected from each source table as model features.
SEASON_STATS = """
    age bb_perc k_perc bb_k obp ld_perc gb_perc fb_perc iffb_perc ifh_perc buh_perc woba wraa wrc spd
    wrc_plus wpa o_swing_perc z_swing_perc swing_perc o_contact_perc z_contact_perc contact_perc zone_perc
    f_strike_perc swstr_perc bsr pull_perc cent_perc oppo_perc soft_perc med_perc hard_perc
""".split()
BATTING_SPLIT_STATS = """
    bb_perc k_perc bb_k obp w_rc w_raa w_oba wrc_plus ld_perc gb_perc fb_perc iffb_perc ifh_perc buh_perc
    pull_perc cent_perc oppo_perc soft_perc med_perc hard_perc
""".split()
BATTED_BALL_STATS = """
    max_hit_speed avg_hit_speed fbld gb max_distance avg_distance avg_hr_distance barrels brl_percent
    brl_pa ev95plus ev95percent
""".split()
PARK_FACTORS = """
    fb_factor gb_factor ld_factor pu_factor factor_1b factor_2b factor_3b hr_factor runs_factor
""".split()
PITCHING_SPLIT_STATS = """
    obp w_oba k_9 bb_9 k_bb hr_9 k_perc bb_perc k_bb_perc whip x_fip fip ld_perc gb_perc fb_perc iffb_perc
    ifh_perc buh_perc pull_perc cent_perc oppo_perc soft_perc med_perc hard_perc
""".split()
WEATHER = ("temp", "w_speed", "w_dir")

# A feature's suffix identifies its source: batter season stats (_b), batter splits by pitcher
# handedness (_bh) and home/away (_ha), Statcast batted balls (_sc), park factors for the batting side (_pf),
# and pitcher splits against that side (_ph).
STATS_BY_SUFFIX = {
    "_b": SEASON_STATS,
    "_bh": BATTING_SPLIT_STATS,
    "_ha": BATTING_SPLIT_STATS,
    "_sc": BATTED_BALL_STATS,
    "_pf": PARK_FACTORS,
    "_ph": PITCHING_SPLIT_STATS,
}


def features_with_suffixes(*suffixes: str) -> tuple[str, ...]:
    """Return the feature column names for the given suffixes, in order."""
    return tuple(
        stat + suffix for suffix in suffixes for stat in STATS_BY_SUFFIX[suffix]
    )


FEATURES = (*features_with_suffixes(*STATS_BY_SUFFIX), *WEATHER, "prior_adi")

# Targets are the box score counts from the batter's same-day game log (_bd) and the feed's fantasy points.
COUNT_TARGETS = tuple(f"{name}_bd" for name in BOX_SCORE_COLUMNS)
POINT_TARGETS = ("dk_points", "fd_points")
TARGETS = (*COUNT_TARGETS, *POINT_TARGETS)

MATRIX_COLUMNS = (*ID_COLUMNS, *FEATURES, *TARGETS)
