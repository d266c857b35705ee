"""DuckDB reference queries for the exact jobs in ``profiles``, plus SQL fragments shared with other checks."""

from hashmark.football import FEATURES

FEATURE_LIST = ", ".join(FEATURES)
FEATURE_NAMES = repr(list(FEATURES))
FEATURE_VECTOR = "[" + ", ".join(f"{name}::DOUBLE" for name in FEATURES) + "]"
HAS_VALID_FEATURES = " AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)
WIN_LABEL_EXPR = "CASE WHEN win_loss = 'W' THEN 1 ELSE 0 END"

# Games whose features are all finite, with the feature vector as x and the label as y.
VALID_GAMES_CTE = f"""usable AS (
    SELECT *, {FEATURE_VECTOR} AS x, {WIN_LABEL_EXPR} AS y FROM game_stats WHERE {HAS_VALID_FEATURES}
)"""
GAME_VALUES_CTE = f"""game_values AS (
    SELECT unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VECTOR}) AS v, {WIN_LABEL_EXPR} AS y
    FROM game_stats
)"""
# Computes bin edges per axis and bins each finite value. Requires axis_values(axis, bins, series, v).
_BINNING_CTES = """scale AS (
    SELECT axis, bins, min(v) AS low, max(v) AS high FROM axis_values WHERE isfinite(v) GROUP BY ALL
), numbers AS (
    SELECT *, unnest(range(CASE WHEN low = high THEN 1 ELSE bins END))::INT AS bin FROM scale
), grid AS (
    SELECT axis, bin, low + bin * (high - low) / bins AS lo,
           CASE WHEN bin = bins - 1 THEN high ELSE low + (bin + 1) * (high - low) / bins END AS hi
    FROM numbers
), binned AS (
    SELECT a.axis, series,
           CASE WHEN low = high THEN 0
                ELSE least(floor(s.bins * (v - low) / (high - low)), s.bins - 1) END AS bin
    FROM axis_values a JOIN scale s ON a.axis IS NOT DISTINCT FROM s.axis
    WHERE isfinite(v)
)"""

TRAINING_TABLE = (
    f"SELECT {FEATURE_LIST}, {WIN_LABEL_EXPR} AS win_loss_binary FROM game_stats"
)

ASSEMBLE_FEATURES = f"""
SELECT game_id, team_id, CASE WHEN {HAS_VALID_FEATURES} THEN {FEATURE_VECTOR} END AS features,
       CASE {" ".join(f"WHEN isfinite({name}::DOUBLE) IS NOT TRUE THEN '{name}'" for name in FEATURES)}
       END AS bad_feature,
       {WIN_LABEL_EXPR} AS win_loss_binary
FROM game_stats
"""

FEATURE_HISTOGRAMS = f"""
WITH {GAME_VALUES_CTE},
panels(axis, bins, feature) AS (VALUES
    (1, 15, 'total_first_downs'), (1, 15, 'passing_first_downs'),
    (2, 6, 'yards_per_play'), (2, 6, 'fumbles'),
    (3, 15, 'total_yards'),
    (4, 8, 'interceptions'), (4, 8, 'punts')),
axis_values AS (SELECT axis, bins, feature AS series, v FROM game_values JOIN panels USING (feature)),
{_BINNING_CTES}
SELECT g.axis AS panel, p.feature, g.bin, lo, hi, count(series) AS n
FROM grid g JOIN panels p ON p.axis = g.axis
LEFT JOIN binned b ON b.series = p.feature AND b.bin = g.bin
GROUP BY ALL
"""

TOTAL_YARDS_HISTOGRAM = (
    f"SELECT bin, lo, hi, n FROM ({FEATURE_HISTOGRAMS}) WHERE panel = 3"
)

HISTOGRAMS_BY_OUTCOME = f"""
WITH {GAME_VALUES_CTE},
axis_values AS (SELECT feature AS axis, 15 AS bins, y AS series, v FROM game_values),
{_BINNING_CTES}
SELECT axis AS feature, bin, lo, hi,
       count(*) FILTER (series = 1) AS n_wins, count(*) FILTER (series = 0) AS n_others
FROM grid LEFT JOIN binned USING (axis, bin)
GROUP BY ALL
"""

YARDS_HISTOGRAM_BY_POSITION = f"""
WITH axis_values AS (
    SELECT field_position AS axis, 15 AS bins, unnest(['rushing', 'passing']) AS series,
           unnest([rushing_yards::DOUBLE, passing_yards::DOUBLE]) AS v
    FROM player
), {_BINNING_CTES}
SELECT g.axis AS field_position, g.bin, lo, hi,
       count(*) FILTER (series = 'rushing') AS n_rushing,
       count(*) FILTER (series = 'passing') AS n_passing
FROM grid g LEFT JOIN binned b ON b.axis IS NOT DISTINCT FROM g.axis AND b.bin = g.bin
GROUP BY ALL
"""

FEATURE_SUMMARY = f"""
WITH {GAME_VALUES_CTE},
finite AS (SELECT *, CASE WHEN isfinite(v) THEN v END AS u FROM game_values)
SELECT feature, count(y) - count(v) AS n_null, count(v) - count(u) AS n_not_finite,
       count(u) AS n_usable, count(DISTINCT u) AS n_distinct,
       min(u) AS min_value, max(u) AS max_value, avg(u) AS mean_value,
       median(u) AS median_value, stddev_samp(u) AS stddev_value
FROM (SELECT unnest({FEATURE_NAMES}) AS feature) LEFT JOIN finite USING (feature)
GROUP BY feature
"""

_VARIABLES = [*FEATURES, "win_loss_binary"]
FEATURE_CORRELATIONS = f"WITH {VALID_GAMES_CTE}\n" + "UNION ALL\n".join(
    f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n_rows,
       CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM (SELECT *, y AS win_loss_binary FROM usable)
""" for index, a in enumerate(_VARIABLES) for b in _VARIABLES[index + 1 :]
)
