"""DuckDB reference queries for the ``leaderboards`` jobs."""

_LEADERBOARD_ORDER = """rushing_yards DESC NULLS LAST, player_name NULLS LAST,
    field_position NULLS LAST, passing_yards DESC NULLS LAST"""

TEAM_RUSHING_GAMES = f"""
SELECT player_name, field_position, team_short, rushing_yards, passing_yards
FROM player JOIN team_lookup USING (team_id)
WHERE team_short = 'SF'
ORDER BY {_LEADERBOARD_ORDER}
"""

TEAM_RUSHING_LEADERBOARD = f"""
SELECT (row_number() OVER (ORDER BY {_LEADERBOARD_ORDER}))::INT AS list_pos, *
FROM ({TEAM_RUSHING_GAMES})
QUALIFY list_pos <= 20
"""

ALL_TEAM_LEADERBOARDS = f"""
SELECT team_short,
       (row_number() OVER (PARTITION BY team_short ORDER BY {_LEADERBOARD_ORDER}))::INT AS list_pos,
       player_name, field_position, rushing_yards, passing_yards
FROM player JOIN team_lookup USING (team_id)
WHERE team_short IS NOT NULL
QUALIFY list_pos <= 20
"""

RANK_ALL_RUSHING_GAMES = """
SELECT row_number() OVER (
           ORDER BY rushing_yards DESC NULLS LAST, game_id NULLS FIRST, player_id NULLS FIRST
       ) AS list_pos,
       rank() OVER (ORDER BY rushing_yards DESC NULLS LAST) AS yards_rank,
       game_id, player_id, rushing_yards
FROM player
"""

PLAYER_SEASON_LEADERS = """
WITH latest AS (
    SELECT * FROM player
    WHERE game_id IS NOT NULL AND player_id IS NOT NULL AND team_id IS NOT NULL AND season IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY season, team_id, player_id, game_id
        ORDER BY reported_at DESC NULLS LAST, rushing_yards DESC NULLS LAST,
                 passing_yards DESC NULLS LAST)
), totals AS (
    SELECT season, team_id, player_id, count(*) AS n_games,
           sum(coalesce(rushing_yards, 0))::BIGINT AS total_rushing,
           sum(coalesce(passing_yards, 0))::BIGINT AS total_passing,
           max(rushing_yards) AS best_rushing
    FROM latest GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY season, team_id ORDER BY total_rushing DESC) AS team_rank
FROM totals
"""
