"""DuckDB reference queries for the ``versions`` jobs, plus tree traversal CTEs shared with other checks."""

from hashmark.football import FEATURES
from hashmark.plans.profiles_sql import (
    FEATURE_NAMES,
    HAS_VALID_FEATURES,
    VALID_GAMES_CTE,
)

# Requires inputs(run_id, x, ...). "visits" has one row per input and visited node; "scored" has only the leaf rows.
TREE_TRAVERSAL_CTES = f"""nodes AS (
    SELECT run_id, n.id AS node_id, n.feature, list_position({FEATURE_NAMES}, n.feature) AS f,
           n.threshold, n.left_id, n.right_id, n.prediction, n.gain, n.row_count
    FROM (SELECT run_id, unnest(nodes) AS n FROM model_runs)
), walk AS (
    SELECT *, 0 AS node_id, 0 AS depth FROM inputs
    UNION ALL
    SELECT walk.* REPLACE (
        CASE WHEN x[f] <= threshold THEN left_id ELSE right_id END AS node_id, depth + 1 AS depth)
    FROM walk JOIN nodes USING (run_id, node_id) WHERE f IS NOT NULL
), visits AS (SELECT * FROM walk JOIN nodes USING (run_id, node_id)
), scored AS (SELECT * FROM visits WHERE f IS NULL)"""


def build_latest_version_sql(condition: str = "true") -> str:
    """Build a subquery for the latest win model version matching ``condition``; empty if its run is missing."""
    return f"""(
    SELECT version_no, run_id FROM (
        SELECT * FROM model_versions WHERE model_name = 'decisiontree' AND {condition}
        ORDER BY version_no DESC LIMIT 1
    ) SEMI JOIN model_runs USING (run_id))"""


PRODUCTION_VERSION_SUBQUERY = build_latest_version_sql("stage = 'Production'")
_LATEST_SCORES_CTES = f"""WITH RECURSIVE {VALID_GAMES_CTE}, newest AS {build_latest_version_sql()},
inputs AS (SELECT * FROM usable, newest), {TREE_TRAVERSAL_CTES}"""
_ALL_SCORES_CTES = f"""WITH RECURSIVE {VALID_GAMES_CTE},
inputs AS (SELECT model_name, version_no, run_id, x, y FROM usable, model_versions), {TREE_TRAVERSAL_CTES}"""
_RMSE_EXPR = "sqrt(avg((prediction - y) ** 2))"

SCORE_WITH_VERSION = f"""{_LATEST_SCORES_CTES}
SELECT game_id, team_id, version_no, prediction FROM scored
UNION ALL
SELECT game_id, team_id, version_no, NULL FROM game_stats, newest WHERE ({HAS_VALID_FEATURES}) IS NOT TRUE
"""

_LATEST_REPORT_ORDER = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in (
        "reported_at",
        "season",
        "game_date",
        "points_scored",
        "win_loss",
        *FEATURES,
    )
)
CORRECTED_GAMES_CTE = f"""corrected AS (
    SELECT * FROM game_stats WHERE game_id IS NOT NULL AND team_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY game_id, team_id ORDER BY {_LATEST_REPORT_ORDER}))"""

FORECAST_GAMES = f"""WITH RECURSIVE {CORRECTED_GAMES_CTE},
dated AS (SELECT * FROM corrected WHERE season IS NOT NULL AND game_date IS NOT NULL),
form AS (
    SELECT g.game_id, g.team_id, coalesce(g.win_loss = 'W', false) AS won, count(h.game_id) AS n_prior,
           [{", ".join(f"round(avg(h.{name}), 6)" for name in FEATURES)}] AS x
    FROM dated g LEFT JOIN (SELECT * FROM dated WHERE {HAS_VALID_FEATURES}) h
        ON h.team_id = g.team_id AND h.season = g.season AND h.game_date < g.game_date
    GROUP BY g.game_id, g.team_id, g.win_loss
), inputs AS (SELECT * FROM form, {PRODUCTION_VERSION_SUBQUERY}), {TREE_TRAVERSAL_CTES},
sides AS (
    SELECT game_id, team_id, n_prior, CASE WHEN n_prior > 0 THEN prediction END AS prediction, won,
           count(*) OVER (PARTITION BY game_id) AS n_sides
    FROM scored
)
SELECT a.game_id, a.team_id, a.n_prior, a.prediction, b.team_id AS opponent_id,
       b.prediction AS opponent_prediction, a.prediction > b.prediction AS favoured, a.won
FROM sides a LEFT JOIN (SELECT * FROM sides WHERE n_sides = 2) b ON a.game_id = b.game_id AND a.team_id <> b.team_id
"""

VERSION_RMSE = f"""{_ALL_SCORES_CTES}
SELECT model_name, version_no, count(*) AS n_rows, {_RMSE_EXPR} AS rmse,
       avg(abs(prediction - y)) AS mae, avg(prediction) AS mean_prediction
FROM scored GROUP BY ALL
"""

PREDICTION_CALIBRATION = f"""{_ALL_SCORES_CTES}
SELECT model_name, version_no, least(floor(10 * prediction), 9)::INT AS bin, count(*) AS n_rows,
       avg(prediction) AS mean_prediction, avg(y) AS win_rate
FROM scored GROUP BY ALL
"""

VERSION_AUC = f"""{_ALL_SCORES_CTES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, version_no ORDER BY prediction)
              + (count(*) OVER (PARTITION BY model_name, version_no, prediction) - 1) / 2 AS middle_rank
    FROM scored
)
SELECT model_name, version_no, count(*) FILTER (y = 1) AS n_wins, count(*) FILTER (y = 0) AS n_others,
       (sum(middle_rank * y) - n_wins * (n_wins + 1) / 2) / nullif(n_wins * n_others, 0) AS auc
FROM ranked GROUP BY model_name, version_no
"""

PUBLISH_VERSIONS = """
SELECT model_name, version_no, run_id, stage, false AS is_new FROM model_versions
UNION ALL
SELECT 'decisiontree',
       (SELECT coalesce(max(version_no), 0) FROM model_versions WHERE model_name = 'decisiontree')
           + row_number() OVER (ORDER BY started_at, run_id),
       run_id, 'None', true
FROM model_runs ANTI JOIN model_versions USING (run_id)
"""

PROMOTE_BEST_VERSION = f"""
SELECT model_name, version_no, rmse, stage AS old_stage,
       CASE WHEN count(rmse) OVER (PARTITION BY model_name) = 0 THEN stage
            WHEN 1 = row_number() OVER (
                PARTITION BY model_name ORDER BY round(rmse, 6) NULLS LAST, version_no DESC
            ) THEN 'Production'
            WHEN stage = 'Production' THEN 'Archived' ELSE stage END AS new_stage
FROM model_versions LEFT JOIN ({VERSION_RMSE}) USING (model_name, version_no)
"""

COMPARE_VERSIONS = f"""
WITH RECURSIVE {VALID_GAMES_CTE},
roles AS (SELECT 'current' AS role, run_id FROM {PRODUCTION_VERSION_SUBQUERY}
          UNION ALL SELECT 'candidate', run_id FROM {build_latest_version_sql()}),
inputs AS (SELECT * FROM (SELECT DISTINCT x FROM usable), roles), {TREE_TRAVERSAL_CTES}
SELECT season, count(*) AS n_rows,
       sqrt(avg((a.prediction - y) ** 2)) AS current_rmse,
       sqrt(avg((b.prediction - y) ** 2)) AS candidate_rmse,
       avg(abs(a.prediction - b.prediction)) AS mean_abs_change,
       count(*) FILTER ((a.prediction >= 0.5) <> (b.prediction >= 0.5)) AS n_flips
FROM usable u
JOIN scored a ON a.x = u.x AND a.role = 'current'
JOIN scored b ON b.x = u.x AND b.role = 'candidate'
GROUP BY season
"""

TEAM_EXPECTED_WINS = f"""{_LATEST_SCORES_CTES}
SELECT team_id, season,
       (SELECT min(team_long) FROM team_lookup t WHERE t.team_id = scored.team_id) AS team_long,
       count(*) AS n_games, sum(y)::BIGINT AS wins, sum(prediction) AS expected_wins, {_RMSE_EXPR} AS rmse
FROM scored GROUP BY team_id, season
"""

THRESHOLD_METRICS = f"""{_LATEST_SCORES_CTES},
cutoffs AS (SELECT unnest(range(10, 100, 10))::INT AS cutoff_pct FROM newest),
calls AS (
    SELECT cutoff_pct, y, prediction >= cutoff_pct::DOUBLE / 100 AS called
    FROM cutoffs LEFT JOIN scored ON true
)
SELECT cutoff_pct,
       count(*) FILTER (called AND y = 1) AS true_pos,
       count(*) FILTER (called AND y = 0) AS false_pos,
       count(*) FILTER (NOT called AND y = 1) AS false_neg,
       count(*) FILTER (NOT called AND y = 0) AS true_neg,
       (true_pos + true_neg) / nullif(count(y), 0) AS accuracy,
       true_pos / nullif(true_pos + false_pos, 0) AS win_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS win_recall
FROM calls GROUP BY cutoff_pct
"""

SAVED_MODEL_IMPORTANCES = f"""{_LATEST_SCORES_CTES},
spread AS (SELECT node_id, count(*) * var_pop(y) AS error FROM visits GROUP BY node_id),
splits AS (
    SELECT feature, gain * row_count AS stored, p.error - l.error - r.error AS worth
    FROM nodes n SEMI JOIN newest USING (run_id)
    LEFT JOIN spread p ON p.node_id = n.node_id
    LEFT JOIN spread l ON l.node_id = n.left_id
    LEFT JOIN spread r ON r.node_id = n.right_id
)
SELECT feature,
       coalesce(sum(stored) / nullif(sum(sum(stored)) OVER (), 0), 0) AS stored_importance,
       coalesce(sum(worth) / nullif(sum(sum(worth)) OVER (), 0), 0) AS current_importance
FROM (SELECT unnest({FEATURE_NAMES}) AS feature FROM newest) LEFT JOIN splits USING (feature)
GROUP BY feature
"""

# Perturb each valid game one feature at a time, substituting a value from each interval between the tree's thresholds.
_PERTURBED_GAMES_CTES = f"""WITH RECURSIVE {VALID_GAMES_CTE}, newest AS {build_latest_version_sql()},
cuts AS (
    SELECT DISTINCT n.feature, n.threshold AS up_to
    FROM (SELECT unnest(nodes) AS n FROM model_runs SEMI JOIN newest USING (run_id))
    WHERE n.feature IS NOT NULL
    UNION ALL SELECT unnest({FEATURE_NAMES}), NULL
), intervals AS (
    SELECT feature AS moved, list_position({FEATURE_NAMES}, feature) AS p,
           (row_number() OVER rising - 1)::INT AS interval_no, lag(up_to) OVER rising AS above, up_to
    FROM cuts WINDOW rising AS (PARTITION BY feature ORDER BY up_to NULLS LAST)
), inputs AS (
    SELECT run_id, moved, interval_no, above, up_to, y,
           coalesce(u.x[p] > above, true) AND coalesce(u.x[p] <= up_to, true) AS unmoved,
           u.x[:p - 1] || [coalesce(up_to, above + 1, 0)] || u.x[p + 1:] AS x
    FROM usable u, intervals, newest
), {TREE_TRAVERSAL_CTES}"""

PARTIAL_DEPENDENCE = f"""{_PERTURBED_GAMES_CTES}
SELECT moved AS feature, interval_no, above, up_to, count(*) FILTER (unmoved) AS n_rows,
       avg(prediction) AS mean_prediction
FROM scored GROUP BY ALL
"""

PERMUTATION_IMPORTANCES = f"""{_PERTURBED_GAMES_CTES},
weighted AS (
    SELECT *, avg(unmoved::INT) OVER (PARTITION BY moved, interval_no) AS chance FROM scored
)
SELECT moved AS feature, sqrt(avg((prediction - y) ** 2) FILTER (unmoved)) AS rmse,
       sqrt(sum(chance * (prediction - y) ** 2) / sum(chance)) AS shuffled_rmse,
       shuffled_rmse - rmse AS rmse_increase
FROM weighted GROUP BY moved
"""

NODE_TRAFFIC = f"""
WITH RECURSIVE {VALID_GAMES_CTE}, inputs AS (SELECT run_id, x, y FROM usable, model_runs), {TREE_TRAVERSAL_CTES},
depths AS (
    SELECT run_id, 0 AS node_id, 0 AS node_depth FROM model_runs
    UNION ALL
    SELECT run_id, unnest([left_id, right_id]), node_depth + 1
    FROM depths JOIN nodes USING (run_id, node_id) WHERE f IS NOT NULL
)
SELECT run_id, node_id, node_depth, feature, threshold, prediction,
       count(y) AS n_rows, avg(y) AS win_rate
FROM nodes JOIN depths USING (run_id, node_id) LEFT JOIN walk USING (run_id, node_id)
GROUP BY ALL
"""

EXPLAIN_PREDICTIONS = f"""{_LATEST_SCORES_CTES}
SELECT v.game_id, v.team_id, v.depth + 1 AS step_no, v.node_id, v.feature, v.threshold,
       v.x[v.f] AS feature_value, v.x[v.f] <= v.threshold AS went_left,
       child.prediction - v.prediction AS prediction_change, final.prediction
FROM visits v
JOIN nodes child ON child.run_id = v.run_id
    AND child.node_id = CASE WHEN v.x[v.f] <= v.threshold THEN v.left_id ELSE v.right_id END
JOIN (SELECT DISTINCT x, prediction FROM scored) final ON final.x = v.x
"""
