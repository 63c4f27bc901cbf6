-- The features in wanted_features for every account of feature_history; the user provides both.
WITH features AS (
    SELECT DISTINCT feature_column, window_rows, rolling_statistic, aggregation FROM wanted_features
), entries AS (
    UNPIVOT (
        SELECT account_id, row_no, (COLUMNS('^daily_|^end_of|^n_trans') * 100)::BIGINT
        FROM feature_history
    ) ON COLUMNS(* EXCLUDE (account_id, row_no)) INTO NAME feature_column VALUE cents
), windows AS (
    SELECT
        account_id,
        feature_column,
        window_rows,
        list(cents) OVER (
            PARTITION BY account_id, feature_column, window_rows
            ORDER BY row_no ROWS window_rows - 1 PRECEDING
        ) AS amounts
    FROM entries
    JOIN (SELECT DISTINCT feature_column, window_rows FROM features) USING (feature_column)
    QUALIFY len(amounts) = window_rows
), centred AS (
    SELECT
        *,
        list_min(amounts) = list_max(amounts) AS flat,
        list_transform(amounts, lambda cents: cents - middle) AS deviations
    FROM (SELECT *, list_avg(amounts) AS middle FROM windows)
), rolled AS (
    UNPIVOT (
        SELECT
            account_id,
            feature_column,
            window_rows,
            middle / 100 AS "mean",
            list_min(amounts) / 100 AS "min",
            list_max(amounts) / 100 AS "max",
            list_sum(amounts) / 100 AS "sum",
            list_stddev_samp(deviations) / 100 AS "std",
            list_median(amounts) / 100 AS "median",
            CASE WHEN window_rows >= 3 THEN if(flat, 0, list_skewness(deviations)) END AS "skew",
            CASE WHEN window_rows >= 4 THEN if(flat, -3, list_kurtosis(deviations)) END AS "kurt"
        FROM centred
    ) ON COLUMNS(* EXCLUDE (account_id, feature_column, window_rows))
    INTO NAME rolling_statistic VALUE x
), series AS (
    SELECT account_id, feature_column, window_rows, rolling_statistic, list(x) AS xs, avg(x) AS mean
    FROM rolled
    SEMI JOIN features USING (feature_column, window_rows, rolling_statistic)
    GROUP BY ALL
), reduced AS (
    SELECT
        account_id,
        feature_column,
        window_rows,
        rolling_statistic,
        list_max(xs) - list_min(xs) <= 1e-12 * greatest(abs(mean), 1) AS flat,
        MAP {
            'mean': mean,
            'min': list_min(xs),
            'max': list_max(xs),
            'sum': list_sum(xs),
            'std': CASE WHEN len(xs) >= 2 THEN if(flat, 0, list_stddev_samp(xs)) END,
            'median': list_median(xs),
            'skew': CASE WHEN len(xs) >= 3
                THEN if(flat, 0, list_skewness(list_transform(xs, lambda x: x - mean)))
            END
        } AS results
    FROM series
), every_feature AS (
    SELECT account_id, unnest((SELECT list(features) FROM features), recursive := true)
    FROM (SELECT DISTINCT account_id FROM feature_history)
)
SELECT every_feature.*, coalesce(results[aggregation], if(aggregation = 'sum', 0, NULL)) AS value
FROM every_feature
LEFT JOIN reduced USING (account_id, feature_column, window_rows, rolling_statistic)
