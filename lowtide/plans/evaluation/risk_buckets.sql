-- uses: optimal_cutoff
WITH tested AS (
    SELECT * FROM usable_scores WHERE fold = 'test'
), positions AS (
    SELECT run_id, scores, unnest(range(12)) * (len(scores) - 1) AS elevenths
    FROM (SELECT run_id, list(score ORDER BY score) AS scores FROM tested GROUP BY run_id)
), edges AS (
    SELECT DISTINCT run_id, below + (above - below) * (elevenths % 11 / 11) AS edge
    FROM (
        SELECT *, scores[elevenths // 11 + 1] AS below, scores[(elevenths + 10) // 11 + 1] AS above
        FROM positions
    )
), buckets AS (
    SELECT
        run_id,
        (row_number() OVER upwards)::INTEGER AS bucket_no,
        edge AS left_edge,
        lead(edge, 1, edge) OVER upwards AS right_edge
    FROM edges
    WINDOW upwards AS (PARTITION BY run_id ORDER BY edge)
    QUALIFY bucket_no = 1 OR left_edge < right_edge
)
SELECT
    buckets.*,
    count(score) AS n_rows,
    count(*) FILTER (target) AS n_positive,
    coalesce(right_edge > cutoff, false) AS high_risk
FROM buckets
LEFT JOIN optimal_cutoff USING (run_id)
LEFT JOIN tested
    ON tested.run_id = buckets.run_id AND score <= right_edge AND (score > left_edge OR bucket_no = 1)
GROUP BY ALL
