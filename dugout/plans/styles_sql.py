"""Brute-force DuckDB SQL equivalents of the style profiles and nearest neighbours in ``dugout.plans.styles``."""

from dugout.functions.values_sql import expand_template
from dugout.plans.styles import STYLE_STATS
from dugout.sources.tables_sql import numbers

STYLE_PROFILES = f"""
    WITH batters AS (
        SELECT fg_id, {expand_template("avg(#) AS #", STYLE_STATS)} FROM {numbers("fg_batters", "fg_id, pa", STYLE_STATS)}
        WHERE fg_id IS NOT NULL AND pa >= 50 AND {" + ".join(STYLE_STATS)} IS NOT NULL GROUP BY fg_id
    )
    SELECT fg_id, [{expand_template("coalesce((# - avg(#) OVER ()) / nullif(stddev_pop(#) OVER (), 0), 0)", STYLE_STATS)}] AS
           profile
    FROM batters
"""

SIMILAR_BATTERS = f"""
    WITH profiles AS MATERIALIZED ({STYLE_PROFILES}),
    pairs AS (
        SELECT a.fg_id, b.fg_id AS similar_fg_id, list_distance(a.profile, b.profile) AS distance
        FROM profiles a JOIN profiles b ON a.fg_id != b.fg_id
    )
    SELECT fg_id, row_number() OVER (PARTITION BY fg_id ORDER BY distance, similar_fg_id)::INT AS place,
           similar_fg_id, distance
    FROM pairs QUALIFY place <= 5
"""
