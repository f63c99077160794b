"""DuckDB SQL equivalents of the ``dugout.plans.links`` jobs."""

from dugout.functions.values_sql import to_first_last_name
from dugout.sources.tables_sql import GAMES, ID_PAIRS


def _unlinked_players_sql(
    provider: str, table: str, name_expr: str, id_column: str
) -> str:
    return f"""
        SELECT DISTINCT '{provider}' AS provider, {name_expr} AS name, {id_column}
        FROM {table} LEFT JOIN player_link USING ({id_column}) WHERE dk_name IS NULL
    """


UNLINKED = f"""(
    {_unlinked_players_sql("feed", "player_games", "name_first_last", "mlb_id")}
    UNION ALL BY NAME {_unlinked_players_sql("batted_balls", "statcast_batters", to_first_last_name("statcast_batters.name"), "mlb_id")}
    UNION ALL BY NAME {_unlinked_players_sql("batters", "fg_batters", "name", "fg_id")}
    UNION ALL BY NAME {_unlinked_players_sql("pitchers", "fg_pitchers", "name", "fg_id")}
)"""

UNLINKED_PIVOT = f"""(
    WITH unlinked AS MATERIALIZED {UNLINKED}
    SELECT n.name AS dk_name, f.mlb_id AS feed, s.mlb_id AS batted_balls, b.fg_id AS batters, p.fg_id AS pitchers
    FROM (SELECT DISTINCT name FROM unlinked) n
    LEFT JOIN unlinked f ON f.provider = 'feed' AND f.name IS NOT DISTINCT FROM n.name
    LEFT JOIN unlinked s ON s.provider = 'batted_balls' AND s.name IS NOT DISTINCT FROM n.name
    LEFT JOIN unlinked b ON b.provider = 'batters' AND b.name IS NOT DISTINCT FROM n.name
    LEFT JOIN unlinked p ON p.provider = 'pitchers' AND p.name IS NOT DISTINCT FROM n.name
)"""

LINK_CANDIDATES = f"(SELECT *, coalesce(feed, batted_balls) AS mlb_id, coalesce(batters, pitchers) AS fg_id FROM {UNLINKED_PIVOT})"

AUDIT_PLAYER_LINKS = f"""
    SELECT row_number() OVER (ORDER BY dk_name NULLS LAST, mlb_id NULLS LAST, fg_id NULLS LAST) AS line_no,
           dk_name, mlb_id, fg_id
    FROM {LINK_CANDIDATES} ORDER BY line_no
"""

REPAIR_PLAYER_LINKS = f"""
    WITH repairs AS MATERIALIZED (
        SELECT mlb_id, fg_id, dk_name FROM {LINK_CANDIDATES}
        QUALIFY count(dk_name) OVER (PARTITION BY dk_name) = 1 AND count(mlb_id) OVER (PARTITION BY mlb_id) = 1
            AND count(fg_id) OVER (PARTITION BY fg_id) = 1
    )
    SELECT l.mlb_id, coalesce(l.fg_id, r.fg_id) AS fg_id, coalesce(l.dk_name, r.dk_name) AS dk_name,
           if(r.mlb_id IS NOT NULL AND (l.fg_id IS NULL OR l.dk_name IS NULL), 'updated', 'kept') AS action
    FROM player_link l LEFT JOIN repairs r ON r.mlb_id = l.mlb_id
    UNION ALL SELECT mlb_id, fg_id, dk_name, 'inserted' FROM repairs ANTI JOIN player_link USING (mlb_id)
"""

SUGGEST_LINKS_BY_NAME = f"""
    WITH folded AS MATERIALIZED (
        SELECT *, regexp_replace(lower(strip_accents(name)), '[^a-z]', '', 'g') AS letters FROM {UNLINKED}
        WHERE letters != ''
    ), pairs AS MATERIALIZED (
        SELECT a.mlb_id, b.fg_id, min(levenshtein(a.letters, b.letters))::INT AS distance
        FROM folded a JOIN folded b ON levenshtein(a.letters, b.letters) <= 2
        WHERE a.mlb_id IS NOT NULL AND b.fg_id IS NOT NULL GROUP BY ALL
    )
    SELECT *, NOT EXISTS (
        FROM pairs o WHERE (o.mlb_id = p.mlb_id) != (o.fg_id = p.fg_id) AND o.distance <= p.distance
    ) AS is_best
    FROM pairs p
"""

PLAYER_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE ties AS {ID_PAIRS},
    reach(mlb_id, other) AS (
        SELECT mlb_id, mlb_id FROM player_link WHERE mlb_id IS NOT NULL
        UNION
        SELECT r.mlb_id, b.mlb_id FROM reach r JOIN ties a ON a.mlb_id = r.other JOIN ties b ON b.fg_id = a.fg_id
    ), members AS (
        SELECT 'mlb' AS id_kind, mlb_id::VARCHAR AS provider_id, min(other) AS cluster_mlb_id FROM reach GROUP BY mlb_id
        UNION ALL
        SELECT 'fg', fg_id, min(other) FROM player_link LEFT JOIN reach USING (mlb_id) WHERE fg_id IS NOT NULL
        GROUP BY fg_id
    )
    SELECT *, count(*) FILTER (id_kind = 'mlb') OVER w AS mlb_ids, count(*) FILTER (id_kind = 'fg') OVER w AS fg_ids,
           mlb_ids > 1 AS tangled
    FROM members WINDOW w AS (PARTITION BY cluster_mlb_id, if(cluster_mlb_id IS NULL, provider_id, ''))
"""

AUDIT_TEAM_LINKS = f"""
    WITH venues AS (SELECT venue AS name, count(*) AS game_rows FROM {GAMES} WHERE venue IS NOT NULL GROUP BY ALL),
    linked AS (SELECT * FROM venues SEMI JOIN team_link ON team_guru = name),
    sides AS (SELECT team_guru, left(side, 1) AS side FROM team_link JOIN park_factor ON team = team_park)
    SELECT 'no_link' AS issue, * FROM venues ANTI JOIN team_link ON team_guru = name
    UNION ALL SELECT 'no_left_factor', * FROM linked ANTI JOIN sides ON team_guru = name AND side = 'L'
    UNION ALL SELECT 'no_right_factor', * FROM linked ANTI JOIN sides ON team_guru = name AND side = 'R'
    UNION ALL SELECT 'no_weather_name', *
    FROM linked ANTI JOIN team_link ON team_guru = name AND team_weather IS NOT NULL
    UNION ALL SELECT DISTINCT 'orphan_forecast', team, 0 FROM weather_today ANTI JOIN team_link ON team_weather = team
              WHERE team IS NOT NULL
    UNION ALL SELECT DISTINCT 'orphan_park', team, 0 FROM park_factor ANTI JOIN team_link ON team_park = team
              WHERE team IS NOT NULL
"""
