"""Schema definitions for all tables.

Each schema maps column names to Spark type names. Provider headers are unreliable, so downloaded columns are
matched to their schema by position and column order matters.
"""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema to a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def _build_schema(
    columns: str, default_type: str, **columns_by_type: str
) -> ColumnTypes:
    type_overrides = {
        name: dtype
        for dtype, names in columns_by_type.items()
        for name in names.split()
    }
    return {name: type_overrides.get(name, default_type) for name in columns.split()}


def _is_percentage(name: str) -> bool:
    return name.endswith("_perc") or name == "hr_fb"


# Integer-valued stats. All other stats are rates.
_COUNT_COLUMNS = """
    season age g ab pa h one_b two_b three_b hr r rbi bb ibb so hbp sf sh gdp sb cs ifh bu buh tbf er
"""


def _build_stats_schema(columns: str) -> ColumnTypes:
    return _build_schema(
        columns,
        "double",
        bigint=_COUNT_COLUMNS,
        string="split name team fg_id",
        date="game_date",
    )


# Columns shared by the game logs and split exports, in the provider's order.
_BATTING_COLUMNS = """
    g pa ab h one_b two_b three_b hr r rbi bb ibb so hbp sf sh gdp sb cs avg bb_perc k_perc bb_k avg1 obp
    slg ops iso babip w_rc w_raa w_oba wrc_plus gb_fb ld_perc gb_perc fb_perc iffb_perc hr_fb ifh_perc
    buh_perc pull_perc cent_perc oppo_perc soft_perc med_perc hard_perc
"""
_PITCHING_COLUMNS = """
    ip tbf h two_b three_b r er hr bb ibb hbp so avg obp slg era w_oba k_9 bb_9 k_bb hr_9 k_perc bb_perc
    k_bb_perc avg1 whip babip lob_perc x_fip fip gb_fb ld_perc gb_perc fb_perc iffb_perc hr_fb ifh_perc
    buh_perc pull_perc cent_perc oppo_perc soft_perc med_perc hard_perc
"""

BATTER_LOG_SCHEMA = _build_stats_schema("game_date name fg_id team" + _BATTING_COLUMNS)
BATTER_SPLIT_SCHEMA = _build_stats_schema("season name fg_id team" + _BATTING_COLUMNS)
TEAM_SPLIT_SCHEMA = _build_stats_schema("season team" + _BATTING_COLUMNS)
PITCHER_LOG_SCHEMA = _build_stats_schema(
    "game_date name fg_id team" + _PITCHING_COLUMNS
)
PITCHER_SPLIT_SCHEMA = _build_stats_schema("season name fg_id team" + _PITCHING_COLUMNS)

BATTER_SEASON_SCHEMA = _build_stats_schema("""
    name team age g ab pa h one_b two_b three_b hr r rbi bb ibb so hbp sf sh gdp sb cs avg ifh bu buh
    bb_perc k_perc bb_k obp slg ops iso babip gb_fb ld_perc gb_perc fb_perc iffb_perc hr_fb ifh_perc
    buh_perc woba wraa wrc spd wrc_plus wpa o_swing_perc z_swing_perc swing_perc o_contact_perc
    z_contact_perc contact_perc zone_perc f_strike_perc swstr_perc bsr pull_perc cent_perc oppo_perc
    soft_perc med_perc hard_perc fg_id
""")

PITCHER_SEASON_SCHEMA = _build_stats_schema("""
    name team ld_perc gb_perc fb_perc iffb_perc wfb wsl wct wcb wch wsf wkn wfb_c wsl_c wct_c wcb_c wch_c
    wsf_c wkn_c o_swing_perc z_swing_perc swing_perc o_contact_perc z_contact_perc contact_perc zone_perc
    f_strike_perc swstr_perc pull_perc cent_perc oppo_perc soft_perc med_perc hard_perc fg_id
""")

GAME_FEED_SCHEMA = _build_schema(
    """
    guru_id mlb_id name_last_first name_first_last p_h hand game_date team oppt h_a game_num game_id
    game_time team_score oppt_score home_ump temp w_condition w_speed w_dir adi prior_adi gs gp pos
    bat_order oppt_pitch_hand oppt_pitch_guru_id oppt_pitch_mlb_id oppt_pitch_name pa woba_num ip w_l_s qs
    fd_points dk_points dd_points yh_points fd_salary dk_salary dd_salary yh_salary fd_pos dk_pos dd_pos
    yh_pos
    """,
    "string",
    date="game_date",
    bigint="""
        guru_id mlb_id game_num team_score oppt_score gs gp bat_order oppt_pitch_guru_id oppt_pitch_mlb_id
        pa qs fd_salary dk_salary dd_salary yh_salary
    """,
    double="temp w_speed adi prior_adi woba_num ip fd_points dk_points dd_points yh_points",
)

SALARIES_SCHEMA = _build_schema(
    """
    guru_id p_h name team salary salary_change points gs gp active pts_game pts_g_sal pts_g_alt last
    days_ago mlb_id espn_id yahoo_id bats throws h_a oppt oppt_hand game_title
    """,
    "string",
    bigint="guru_id salary salary_change gs gp days_ago mlb_id espn_id yahoo_id",
    double="points pts_game pts_g_sal pts_g_alt last",
)

BATTED_BALLS_SCHEMA = _build_schema(
    """
    name attempts max_hit_speed min_hit_speed avg_hit_speed fbld gb max_distance avg_distance
    avg_hr_distance mlb_id player_type season resp_batter_id barrels brl_percent brl_pa ev95plus
    ev95percent row_id
    """,
    "double",
    string="name player_type row_id",
    bigint="mlb_id season resp_batter_id",
)

ODDS_SCHEMA = _build_schema(
    "team oppo line moneyline over_under projected_runs projected_runs_change today",
    "double",
    string="team oppo",
    bigint="moneyline",
    date="today",
)

FORECAST_SCHEMA = _build_schema(
    "team today game_time adi temp humidity feels_like w_condition precip_perc w_speed w_dir",
    "double",
    string="team w_condition w_dir",
    date="today",
)

# Manually maintained reference tables.
PLAYER_LINK_SCHEMA = _build_schema("mlb_id fg_id dk_name", "string", bigint="mlb_id")
TEAM_LINK_SCHEMA = _build_schema("team_guru team_park team_weather", "string")
PARK_FACTOR_SCHEMA = _build_schema(
    "team side fb_factor gb_factor ld_factor pu_factor factor_1b factor_2b factor_3b hr_factor runs_factor",
    "double",
    string="team side",
)


def _to_storage_schema(schema: ColumnTypes) -> ColumnTypes:
    """Return the storage schema for a stats table, which keeps dates and percentages as raw provider strings."""
    return {
        name: "string" if dtype == "date" or _is_percentage(name) else dtype
        for name, dtype in schema.items()
    }


# Schemas of the season's tables as stored in the data directory.
STORED_SCHEMAS: Mapping[str, ColumnTypes] = {
    "player_games": {**GAME_FEED_SCHEMA, "game_date": "bigint"},
    "player_link": PLAYER_LINK_SCHEMA,
    "team_link": TEAM_LINK_SCHEMA,
    "park_factor": PARK_FACTOR_SCHEMA,
    "fg_batters": _to_storage_schema(BATTER_SEASON_SCHEMA),
    "fg_batters_daily": _to_storage_schema(BATTER_LOG_SCHEMA),
    "fg_batter_splits": _to_storage_schema({"split": "string", **BATTER_SPLIT_SCHEMA}),
    "fg_pitchers": _to_storage_schema(PITCHER_SEASON_SCHEMA),
    "fg_pitcher_splits": _to_storage_schema(
        {"split": "string", **PITCHER_SPLIT_SCHEMA}
    ),
    "statcast_batters": BATTED_BALLS_SCHEMA,
    "weather_today": {**FORECAST_SCHEMA, "today": "string"},
}

# Additional tables in the data directory, needed only by the point-in-time matrix and the lineup portfolio.
ARCHIVED_SCHEMAS: Mapping[str, ColumnTypes] = {
    "fg_pitchers_daily": _to_storage_schema(PITCHER_LOG_SCHEMA),
    "fg_pitcher_splits_daily": _to_storage_schema(
        {"split": "string", **PITCHER_LOG_SCHEMA}
    ),
    "statcast_history": {"run_date": "date", **BATTED_BALLS_SCHEMA},
}

# One row per download.
LANDED_PAGES_SCHEMA: ColumnTypes = {
    "page_id": "bigint",
    "table_name": "string",
    "division": "string",
    "run_date": "date",
    "fetched_at": "timestamp_ntz",
    "body": "binary",
}
