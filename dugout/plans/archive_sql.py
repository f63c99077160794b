"""DuckDB SQL reference queries for the export and snapshot jobs in ``dugout.plans.archive``."""

from dugout.plans.ingest_sql import INGEST_ALL_SOURCES
from dugout.sources.tables_sql import GAMES, table

EXPORT_CURRENT_TABLES = f"SELECT table_name, row_count FROM ({INGEST_ALL_SOURCES})"

EXPORT_STORED_TABLE = f"SELECT * FROM {table('statcast_batters')}"

SNAPSHOT_GAME_FEED = f"SELECT * EXCLUDE (raw_date, venue, bat_hand) FROM {GAMES} WHERE game_date IS NOT NULL"
