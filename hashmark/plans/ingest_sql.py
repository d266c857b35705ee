"""DuckDB reference queries for the table jobs in ``ingest``."""

PLAN_TABLE_LOADS = """
WITH picked AS (
    SELECT folder, entry_name, size_bytes,
           CASE WHEN regexp_full_match(split_part(entry_name, '.', 1), '[A-Za-z0-9_]+')
                THEN lower(split_part(entry_name, '.', 1)) END AS table_name
    FROM store_listing
    WHERE size_bytes > 0 AND len(string_split(entry_name, '.')) = 2
)
SELECT *, 'tables/' || folder || '/' || table_name AS table_location,
       CASE WHEN table_name IS NULL THEN 'bad_name'
            WHEN count(*) OVER (PARTITION BY folder, table_name) > 1 THEN 'collision'
            ELSE 'ok' END AS status
FROM picked
"""

OVERWRITE_WITH_NEW_SCHEMA = """
SELECT game_id, team_id, season, points_scored, win_loss FROM game_stats
"""

DROP_AND_REGISTER_TABLE = """
SELECT step_no, action, in_catalog, stored_rows,
       CASE WHEN in_catalog THEN stored_rows END AS table_rows,
       CASE WHEN in_catalog THEN width END AS table_columns
FROM (VALUES (1, 'register', true), (2, 'drop', false), (3, 'drop_again', false),
             (4, 'register_again', true)) AS steps(step_no, action, in_catalog),
     (SELECT count(*) AS stored_rows FROM game_stats),
     (SELECT count(*)::INT AS width FROM (DESCRIBE game_stats))
"""
