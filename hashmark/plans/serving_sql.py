"""DuckDB reference queries for the exact jobs in ``serving``."""

from hashmark.football import FEATURES
from hashmark.plans.profiles_sql import FEATURE_LIST, GAME_VALUES_CTE, VALID_GAMES_CTE
from hashmark.plans.versions_sql import TREE_TRAVERSAL_CTES, build_latest_version_sql

_PAYLOAD_FEATURE_NAMES = repr([name.upper() for name in FEATURES])

# "parsed" holds each request's layout and validation error; "request_rows" holds valid requests' feature vectors (x).
PARSED_REQUESTS_CTES = f"""documents AS (
    SELECT DISTINCT request_id, received_at, model_name, version_no,
           CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM scoring_requests
), layouts AS (
    SELECT *, CASE WHEN json_type(doc, '$.inputs') = 'OBJECT' THEN 'named'
                   WHEN json_type(doc, '$.inputs') = 'ARRAY' THEN 'plain'
                   WHEN json_type(doc, '$.inputs') IS NULL AND json_type(doc, '$.columns') = 'ARRAY'
                        AND json_type(doc, '$.data') = 'ARRAY' THEN 'split' END AS layout
    FROM documents
), bodies AS (
    SELECT *,
           CASE layout WHEN 'named' THEN json_keys(doc, '$.inputs')
                       WHEN 'split' THEN json_extract_string(doc, '$.columns[*]')
                       ELSE {_PAYLOAD_FEATURE_NAMES} END AS names,
           CASE layout WHEN 'named' THEN json_extract(doc, '$.inputs.*')
                       WHEN 'split' THEN json_extract(doc, '$.data[*]')
                       ELSE json_extract(doc, '$.inputs[*]') END AS lists
    FROM layouts
), shapes AS (
    SELECT *,
           [list_position(names, name) FOR name IN {_PAYLOAD_FEATURE_NAMES}] AS positions,
           [CASE WHEN json_type(l) = 'ARRAY' THEN json_extract(l, '$[*]') END FOR l IN lists] AS cells
    FROM bodies
), tables AS (
    SELECT *,
           CASE WHEN layout = 'named' THEN [coalesce(len(cells[p]), -1) FOR p IN positions]
                ELSE [coalesce(len(r), -1) FOR r IN cells] END AS lengths,
           CASE WHEN layout = 'named'
                THEN [[cells[p][i + 1] FOR p IN positions] FOR i IN range(len(cells[positions[1]]))]
                ELSE [[r[p] FOR p IN positions] FOR r IN cells] END AS json_rows
    FROM shapes
), numbers AS (
    SELECT *, [[CASE WHEN json_type(c) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(c AS DOUBLE) END
                FOR c IN r] FOR r IN json_rows] AS feature_rows
    FROM tables
), parsed AS (
    SELECT request_id, received_at, model_name, version_no, layout, feature_rows,
           CASE WHEN layout IS NULL THEN 'unreadable'
                WHEN list_sort([n FOR n IN names IF list_contains({_PAYLOAD_FEATURE_NAMES}, n)])
                     <> list_sort({_PAYLOAD_FEATURE_NAMES}) THEN 'bad_columns'
                WHEN len([n FOR n IN lengths IF n < 0
                          OR n <> CASE WHEN layout = 'named' THEN lengths[1] ELSE len(names) END]) > 0
                     THEN 'ragged'
                WHEN len(feature_rows) = 0 THEN 'no_rows'
                WHEN len([v FOR v IN flatten(feature_rows) IF isfinite(v) IS NOT TRUE]) > 0
                     THEN 'bad_value' END AS problem
    FROM numbers
), request_rows AS (
    SELECT request_id, received_at, model_name, version_no, layout, unnest(feature_rows) AS x,
           (generate_subscripts(feature_rows, 1) - 1)::INT AS row_pos
    FROM parsed WHERE problem IS NULL
)"""

DECODE_REQUESTS = f"""
WITH {PARSED_REQUESTS_CTES}
SELECT request_id, row_pos, layout,
       {", ".join(f"x[{i}] AS {name}" for i, name in enumerate(FEATURES, start=1))}
FROM request_rows
"""

VALIDATE_REQUESTS = f"""
WITH {PARSED_REQUESTS_CTES}
SELECT request_id, layout,
       coalesce(problem, CASE WHEN run_id IS NULL THEN 'unknown_model' ELSE 'ok' END) AS status,
       CASE WHEN status = 'ok' THEN len(feature_rows)::INT END AS n_rows
FROM parsed LEFT JOIN model_versions USING (model_name, version_no)
"""

SCORE_REQUESTS = f"""
WITH RECURSIVE {PARSED_REQUESTS_CTES},
inputs AS (
    SELECT request_id, row_pos, x, run_id
    FROM request_rows JOIN model_versions USING (model_name, version_no)
), {TREE_TRAVERSAL_CTES}
SELECT request_id, row_pos, prediction, NULL::VARCHAR AS error_code FROM scored
UNION ALL
SELECT request_id, NULL, NULL, CASE WHEN problem IS NULL THEN 'unknown_model' ELSE 'bad_payload' END
FROM parsed ANTI JOIN scored USING (request_id)
"""

SCORE_TABLE_BY_REQUESTS = f"""
WITH RECURSIVE {VALID_GAMES_CTE},
numbered AS (
    SELECT team_id, game_id, x,
           row_number() OVER (PARTITION BY team_id ORDER BY game_id NULLS FIRST, {FEATURE_LIST}) - 1 AS i
    FROM usable
), inputs AS (SELECT * FROM numbered, {build_latest_version_sql("version_no = 1")}), {TREE_TRAVERSAL_CTES}
SELECT team_id, (i // 100)::INT AS batch_no, (i % 100)::INT AS row_pos, game_id, prediction FROM scored
"""

REQUEST_FEATURE_DRIFT = f"""
WITH {PARSED_REQUESTS_CTES}, {GAME_VALUES_CTE},
scale AS (
    SELECT feature, min(v) AS low, max(v) AS high FROM game_values WHERE isfinite(v)
    GROUP BY feature HAVING low < high
), all_values AS (
    SELECT feature, v, true AS stored FROM game_values WHERE isfinite(v)
    UNION ALL
    SELECT unnest({list(FEATURES)!r}), unnest(x), false FROM request_rows
), binned AS (
    SELECT feature, stored,
           CASE WHEN v < low THEN -1 WHEN v > high THEN 15
                ELSE least(floor(15 * (v - low) / (high - low)), 14) END AS bin
    FROM all_values JOIN scale USING (feature)
), grid AS (SELECT feature, unnest(range(-1, 16))::INT AS bin FROM scale)
SELECT g.feature, g.bin, count(*) FILTER (stored) AS n_games, count(*) FILTER (NOT stored) AS n_requested
FROM grid g LEFT JOIN binned b ON b.feature = g.feature AND b.bin = g.bin
GROUP BY ALL
"""

DAILY_REQUEST_DRIFT = f"""
WITH {PARSED_REQUESTS_CTES}, {GAME_VALUES_CTE},
scale AS (
    SELECT feature, min(v) AS low, max(v) AS high FROM game_values WHERE isfinite(v)
    GROUP BY feature HAVING low < high
), all_values AS (
    SELECT NULL::DATE AS "day", feature, v FROM game_values WHERE isfinite(v)
    UNION ALL
    SELECT received_on, unnest({list(FEATURES)!r}), unnest(x)
    FROM request_rows JOIN (SELECT DISTINCT request_id, received_at::DATE AS received_on FROM scoring_requests)
    USING (request_id)
), counts AS (
    SELECT "day", feature, count(*) AS n,
           CASE WHEN v < low THEN -1 WHEN v > high THEN 15
                ELSE least(floor(15 * (v - low) / (high - low)), 14) END AS bin
    FROM all_values JOIN scale USING (feature) GROUP BY ALL
), grid AS (
    SELECT DISTINCT "day", feature, unnest(range(-1, 16)) AS bin FROM counts WHERE "day" IS NOT NULL
), shares AS (
    SELECT g.*, coalesce(sent.n, 0) AS n,
           (coalesce(sent.n, 0) + 0.5) / (sum(sent.n) OVER one + 8.5) AS p,
           (coalesce(games.n, 0) + 0.5) / (sum(games.n) OVER one + 8.5) AS q
    FROM grid g
    LEFT JOIN counts sent ON sent.feature = g.feature AND sent.bin = g.bin AND sent."day" = g."day"
    LEFT JOIN counts games ON games.feature = g.feature AND games.bin = g.bin AND games."day" IS NULL
    WINDOW one AS (PARTITION BY g."day", g.feature)
)
SELECT "day", feature, sum(n)::BIGINT AS n_values, (sum(n) FILTER (bin IN (-1, 15)))::BIGINT AS n_outside,
       sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL
"""

REPLAY_REQUESTS = f"""
WITH RECURSIVE {PARSED_REQUESTS_CTES},
newest AS (
    SELECT model_name, max(version_no) AS newest_version, arg_max(run_id, version_no) AS newest_run
    FROM model_versions GROUP BY model_name
), inputs AS (
    SELECT request_id, row_pos, x, model_name, version_no, newest_version,
           unnest(['asked', 'newest']) AS role, unnest([run_id, newest_run]) AS run_id
    FROM request_rows JOIN model_versions USING (model_name, version_no) JOIN newest USING (model_name)
), {TREE_TRAVERSAL_CTES}
SELECT a.model_name, a.version_no, a.newest_version, count(DISTINCT request_id) AS n_requests,
       count(*) AS n_rows, avg(abs(a.prediction - b.prediction)) AS mean_abs_change,
       max(abs(a.prediction - b.prediction)) AS max_abs_change
FROM scored a JOIN scored b USING (request_id, row_pos)
WHERE a.role = 'asked' AND b.role = 'newest'
GROUP BY ALL
"""
