"""DuckDB reference queries for the exact split and tree jobs in ``training``."""

from hashmark.plans.profiles_sql import FEATURE_NAMES, VALID_GAMES_CTE


def _build_candidate_splits_sql(rows: str) -> str:
    """Build a query for each node's candidate splits in ``rows(node_id, x, y)`` and their squared error reduction."""
    return f"""
    SELECT *, ((wins_left * n - wins * n_left)::HUGEINT ** 2) / (n_left * (n - n_left)) / n AS error_drop
    FROM (
        SELECT node_id, f, (v + lead(v) OVER up) / 2 AS threshold,
               sum(count(*)) OVER up AS n_left, sum(sum(y)) OVER up AS wins_left,
               sum(count(*)) OVER whole AS n, sum(sum(y)) OVER whole AS wins
        FROM (SELECT node_id, y, unnest(x) AS v, generate_subscripts(x, 1) AS f FROM {rows})
        GROUP BY node_id, f, v
        WINDOW whole AS (PARTITION BY node_id, f), up AS (PARTITION BY node_id, f ORDER BY v)
    )
    WHERE threshold IS NOT NULL"""


def _build_tree_level_sql(level: int) -> str:
    return f"""splits_{level} AS (
    SELECT node_id, f, threshold FROM ({_build_candidate_splits_sql(f"rows_{level}")})
    WHERE error_drop > 0
    QUALIFY 1 = row_number() OVER (PARTITION BY node_id ORDER BY error_drop DESC, f, threshold)
), rows_{level + 1} AS (
    SELECT 2 * node_id + (x[f] > threshold)::INT AS node_id, x, y
    FROM rows_{level} JOIN splits_{level} USING (node_id)
)"""


BEST_SPLIT_PER_FEATURE = f"""
WITH {VALID_GAMES_CTE}, root AS (SELECT 1 AS node_id, x, y FROM usable)
SELECT {FEATURE_NAMES}[f] AS feature, threshold, error_drop / n AS gain,
       n_left::BIGINT AS n_left, (n - n_left)::BIGINT AS n_right,
       wins_left / n_left AS win_rate_left, (wins - wins_left) / (n - n_left) AS win_rate_right
FROM ({_build_candidate_splits_sql("root")})
QUALIFY 1 = row_number() OVER (PARTITION BY f ORDER BY error_drop DESC, threshold)
"""

EXACT_GREEDY_TREE = f"""
WITH {VALID_GAMES_CTE}, rows_0 AS (SELECT 1 AS node_id, x, y FROM usable),
{", ".join(_build_tree_level_sql(level) for level in range(4))},
all_rows AS ({" UNION ALL ".join(f"FROM rows_{level}" for level in range(5))}),
all_splits AS ({" UNION ALL ".join(f"FROM splits_{level}" for level in range(4))})
SELECT node_id, {FEATURE_NAMES}[f] AS feature, threshold, count(*) AS n_rows, avg(y) AS prediction
FROM all_rows LEFT JOIN all_splits USING (node_id)
GROUP BY ALL
"""
