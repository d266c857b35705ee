"""DuckDB reference queries for the ``by_team`` jobs, run against the source tables."""

from hashmark.football import GAME_COLUMNS, GAME_KEY, PLAYER_COLUMNS
from hashmark.plans.leaderboards_sql import TEAM_RUSHING_LEADERBOARD

_LATEST_REPORT_ORDER = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ("reported_at", *GAME_COLUMNS)
    if name not in GAME_KEY
)

TEAM_GAME_LOG = f"""
WITH games AS (
    FROM game_stats QUALIFY 1 = row_number() OVER (PARTITION BY game_id, team_id ORDER BY {_LATEST_REPORT_ORDER})
)
SELECT p.game_id, p.team_id, player_id, player_name, field_position, rushing_yards, passing_yards,
       game_date, points_scored, win_loss, total_yards
FROM player p
JOIN team_lookup t ON p.team_id = t.team_id AND t.team_short = 'SF'
LEFT JOIN games g ON p.game_id = g.game_id AND p.team_id = g.team_id
"""

STORED_TEAM_LEADERBOARD = TEAM_RUSHING_LEADERBOARD

PURGE_UNKNOWN_TEAMS = f"""
SELECT {", ".join(PLAYER_COLUMNS)} FROM player WHERE team_id IN (SELECT team_id FROM team_lookup)
"""
