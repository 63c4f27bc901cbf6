-- uses: archive_values, align_scoring_requests, serving_features
WITH names AS (
    SELECT
        format('f_f_{}__rolling_{}_10_days_{}', feature_column, rolling_statistic, aggregation)
            AS feature_name,
        row_number() OVER (ORDER BY feature_column, rolling_statistic, aggregation) AS slot
    FROM serving_features
), edges AS (
    SELECT
        feature_name,
        list_transform(range(1, 10), lambda k: ascending[(k * len(ascending) + 9) // 10]) AS edges
    FROM (
        SELECT feature_name, list(value ORDER BY value) FILTER (value IS NOT NULL) AS ascending
        FROM archive_values
        GROUP BY feature_name
    )
), binned AS (
    SELECT
        batch_name,
        feature_name,
        if(value IS NULL, 10, coalesce(len(list_filter(edges, lambda edge: edge < value)), 0)) AS bin,
        count(*) AS n
    FROM (
        SELECT batch_name, feature_name, features[slot] AS value
        FROM names, align_scoring_requests
        JOIN (SELECT DISTINCT line_id, batch_name FROM scoring_lines) USING (line_id)
        WHERE is_valid
        UNION ALL SELECT NULL, feature_name, value FROM archive_values
    )
    LEFT JOIN edges USING (feature_name)
    GROUP BY ALL
), shares AS (
    SELECT
        batch_name,
        feature_name,
        bin,
        coalesce(n, 0) AS found,
        (found + 0.5) / (sum(coalesce(n, 0)) OVER bins + 5.5) AS b,
        (coalesce(expected, 0) + 0.5) / (sum(coalesce(expected, 0)) OVER bins + 5.5) AS a
    FROM (
        SELECT DISTINCT batch_name, feature_name, unnest(range(11)) AS bin
        FROM binned
        WHERE batch_name IS NOT NULL
    )
    LEFT JOIN binned USING (batch_name, feature_name, bin)
    LEFT JOIN (
        SELECT feature_name, bin, n AS expected FROM binned WHERE batch_name IS NULL
    ) USING (feature_name, bin)
    WINDOW bins AS (PARTITION BY batch_name, feature_name)
)
SELECT
    batch_name,
    feature_name,
    sum(found)::BIGINT AS n_instances,
    max(found) FILTER (bin = 10) AS n_missing,
    sum((b - a) * ln(b / a)) AS psi
FROM shares
GROUP BY batch_name, feature_name
