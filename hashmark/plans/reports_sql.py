"""DuckDB reference queries for the jobs in ``reports``."""

GAME_POINTS_WITH_TEAMS = """
SELECT points_scored, team_id, division, team_long FROM game_stats JOIN team_lookup USING (team_id)
"""

TEAM_AVERAGE_POINTS = """
SELECT team_id, team_long, division, count(*) AS n_rows, count(points_scored) AS n_scores,
       avg(points_scored) AS avg_points
FROM game_stats JOIN team_lookup USING (team_id)
GROUP BY ALL
"""

DIVISION_POINTS_VIEW = """
SELECT division, season, count(*) AS n_rows, count(DISTINCT team_id) AS n_teams,
       sum(points_scored)::BIGINT AS total_points, avg(points_scored) AS avg_points,
       max(points_scored) AS max_points
FROM game_stats JOIN team_lookup USING (team_id)
GROUP BY ALL
"""

TEAM_SEASON_RECORDS = """
WITH latest AS (
    SELECT * FROM game_stats
    WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND season IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY season, team_id, game_id
        ORDER BY reported_at DESC NULLS LAST, points_scored DESC NULLS LAST, win_loss DESC NULLS LAST)
)
SELECT season, team_id, count(*) AS n_games,
       count(*) FILTER (win_loss = 'W') AS wins,
       count(*) FILTER (win_loss = 'L') AS losses,
       count(*) FILTER (win_loss = 'T') AS ties,
       count(*) FILTER (win_loss IS NULL OR win_loss NOT IN ('W', 'L', 'T')) AS n_other,
       sum(coalesce(points_scored, 0))::BIGINT AS total_points,
       wins / n_games AS win_share
FROM latest GROUP BY season, team_id
"""

WIN_RATE_BY_TURNOVERS = """
SELECT interceptions, fumbles, (floor(total_yards / 100) * 100)::BIGINT AS yards_from,
       count(*) AS n_games, count(*) FILTER (win_loss = 'W') AS n_wins, n_wins / n_games AS win_rate
FROM game_stats
WHERE interceptions IS NOT NULL AND fumbles IS NOT NULL AND total_yards IS NOT NULL
GROUP BY 1, 2, 3
"""

PREVIEW_GAMES = """
SELECT (row_number() OVER (
           ORDER BY game_id NULLS FIRST, team_id NULLS FIRST, win_loss NULLS FIRST,
                    points_scored NULLS FIRST, total_yards NULLS FIRST))::INT AS list_pos,
       game_id, team_id, win_loss, points_scored, total_yards,
       CASE WHEN win_loss = 'W' THEN 1 ELSE 0 END AS win_loss_binary
FROM game_stats
QUALIFY list_pos <= 20
"""

TEAM_KEY_AUDIT = """
SELECT team_id,
       count(*) FILTER (source = 'lookup') AS lookup_rows,
       count(*) FILTER (source = 'game') AS game_rows,
       count(*) FILTER (source = 'player') AS player_rows,
       CASE WHEN team_id IS NULL THEN 'null_id'
            WHEN lookup_rows = 0 THEN 'unknown'
            WHEN lookup_rows > 1 THEN 'multiplied'
            WHEN game_rows = 0 AND player_rows = 0 THEN 'unused'
            ELSE 'ok' END AS status
FROM (SELECT team_id, 'lookup' AS source FROM team_lookup
      UNION ALL SELECT team_id, 'game' FROM game_stats
      UNION ALL SELECT team_id, 'player' FROM player)
GROUP BY team_id
"""

RECONCILE_PLAYER_YARDS = """
WITH teams AS (
    SELECT game_id, team_id, coalesce(total_yards, 0)::BIGINT AS team_yards
    FROM game_stats WHERE game_id IS NOT NULL AND team_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY game_id, team_id ORDER BY reported_at DESC NULLS LAST, team_yards DESC)
), each_player AS (
    SELECT game_id, team_id, coalesce(rushing_yards, 0)::BIGINT + coalesce(passing_yards, 0) AS yards
    FROM player WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY game_id, team_id, player_id ORDER BY reported_at DESC NULLS LAST, yards DESC)
), players AS (
    SELECT game_id, team_id, sum(yards)::BIGINT AS player_yards, count(*) AS n
    FROM each_player GROUP BY ALL
)
SELECT game_id, team_id, team_yards, player_yards, coalesce(n, 0) AS n_players,
       CASE WHEN player_yards IS NULL THEN 'no_players'
            WHEN team_yards IS NULL THEN 'no_game' ELSE 'differs' END AS status
FROM teams FULL JOIN players USING (game_id, team_id)
WHERE team_yards IS DISTINCT FROM player_yards
"""
