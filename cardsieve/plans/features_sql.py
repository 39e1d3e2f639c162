"""DuckDB reference queries for the feature jobs."""

from cardsieve.plans.shared_sql import (
    EVENTS_CTE,
    HISTORY_CTE,
    PREDICTOR_NAMES_CTE,
    count_where,
    finite,
    pivot_features_sql,
)
from cardsieve.schema import PREDICTORS, PREDICTOR_COLUMNS

_FITTED_STATS_CTE = f"""{HISTORY_CTE},
medians AS (
    SELECT feature_name, coalesce(median(value), 0) AS fill FROM labelled_values GROUP BY ALL),
filled AS (
    SELECT *, coalesce(value, fill) AS x FROM labelled_values JOIN medians USING (feature_name)),
moments AS (
    SELECT feature_name, count(*) AS row_count, avg(x) AS mean_value, stddev_pop(x) AS std_value,
           IF(min(x) = max(x), 1, std_value) AS scale_value
    FROM filled GROUP BY feature_name)"""


def engineered(quartile_table: str) -> str:
    """Build CTEs that deduplicate raw transactions and derive their features.

    Outlier scores use the amount quartiles of ``quartile_table``.
    """
    return f"""
    deliveries AS (
        SELECT DISTINCT ON (raw_id) * REPLACE ({finite("amount")} AS amount) FROM raw_txns),
    quartiles AS (
        SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
        FROM {quartile_table} WHERE isfinite(amount)),
    engineered AS (
        SELECT raw_id AS row_key, *, ln(IF(amount > 0, amount, NULL)) AS log_amt,
               CASE WHEN amount IS NULL THEN NULL WHEN q1 = q3 THEN 0
                    ELSE greatest(0, q1 - amount, amount - q3) / (q3 - q1) END AS outlier_score,
               (isodow(event_time) - 1)::DOUBLE AS day_of_week,
               (isodow(event_time) > 5)::DOUBLE AS is_weekend
        FROM deliveries, quartiles)"""


ENGINEER_FEATURES = f"""
WITH {engineered("deliveries")}
SELECT raw_id, amount, log_amt, outlier_score, day_of_week, is_weekend FROM engineered
"""

CLEAN_TRAINING_TABLE = f"""
WITH {HISTORY_CTE} SELECT row_id, {", ".join(PREDICTOR_COLUMNS)}, is_fraud FROM labelled
"""

FEATURE_MISSING_PROFILE = f"""
SELECT feature_name, {count_where("x IS NULL")} AS null_count,
       {count_where("isnan(x)")} AS nan_count,
       {count_where("isinf(x) AND x > 0")} AS pos_inf_count,
       {count_where("isinf(x) AND x < 0")} AS neg_inf_count,
       {count_where("isfinite(x)")} AS finite_count,
       min({finite("x")}) AS min_value, max({finite("x")}) AS max_value
FROM (SELECT unnest({list(PREDICTORS)}) AS feature_name,
             unnest([{", ".join(PREDICTOR_COLUMNS)}]) AS x FROM txn_history)
GROUP BY ALL
"""

FEATURE_MEDIANS = f"""
WITH {HISTORY_CTE}
SELECT feature_name, count(value) AS value_count, median(value) AS median_value
FROM labelled_values GROUP BY ALL
"""

IMPUTE_MEDIAN = f"""
WITH {_FITTED_STATS_CTE}
SELECT row_key AS row_id, {pivot_features_sql("coalesce(value, fill)")},
       ({count_where("value IS NULL")})::INT AS filled_count
FROM history_values JOIN medians USING (feature_name) GROUP BY ALL
"""

FEATURE_MOMENTS = f"WITH {_FITTED_STATS_CTE} SELECT * FROM moments"

STANDARD_SCALE = f"""
WITH {_FITTED_STATS_CTE}
SELECT row_key AS row_id, {pivot_features_sql("(x - mean_value) / scale_value")}, is_fraud
FROM filled JOIN moments USING (feature_name) GROUP BY ALL
"""

PREPROCESS_NEW_EVENTS = f"""
WITH {_FITTED_STATS_CTE}, {EVENTS_CTE}
SELECT msg_id, {pivot_features_sql("(coalesce(value, fill) - mean_value) / scale_value")}
FROM events CROSS JOIN moments JOIN medians USING (feature_name)
LEFT JOIN events_values USING (row_key, feature_name)
GROUP BY ALL
"""

CLASS_WEIGHTS = """
SELECT is_fraud, count(*) AS row_count,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS balanced_weight,
       IF(is_fraud = 1, (sum(count(*)) OVER () - count(*)) / count(*), 1) AS boost_weight
FROM txn_history WHERE is_fraud IN (0, 1) GROUP BY is_fraud
"""

MINORITY_NEIGHBOURS = f"""
WITH {_FITTED_STATS_CTE},
points AS MATERIALIZED (
    SELECT row_key, list(x ORDER BY feature_name) AS vector FROM filled
    WHERE is_fraud = (SELECT (avg(is_fraud) <= 0.5)::INT FROM labelled) GROUP BY row_key),
pairs AS (
    SELECT a.row_key AS row_id, b.row_key AS neighbour_id,
           list_distance(a.vector, b.vector) AS distance
    FROM points a JOIN points b ON a.row_key != b.row_key)
SELECT row_id,
       row_number() OVER (PARTITION BY row_id ORDER BY round(distance ** 2, 10), neighbour_id)::INT
           AS neighbour_rank,
       neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5
"""

FEATURE_RANK = f"""
WITH {HISTORY_CTE}, {PREDICTOR_NAMES_CTE},
correlated AS (
    SELECT feature_name, count(value) AS value_count,
           {finite("corr(value, is_fraud)")} AS correlation
    FROM labelled_values GROUP BY feature_name)
SELECT feature_name, value_count, correlation,
       row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, place)::INT
           AS feature_rank,
       feature_rank <= 10 AS selected
FROM correlated JOIN predictors USING (feature_name)
"""
