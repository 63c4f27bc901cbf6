-- uses: usable_scores
WITH classes AS (
    SELECT
        run_id,
        class::VARCHAR AS report_line,
        count(*) FILTER (target = class AND (score > 0.5) = class) AS hits,
        count(*) FILTER ((score > 0.5) = class) AS predictions,
        count(*) FILTER (target = class) AS support,
        if(hits = 0, 0, hits / predictions) AS precision_score,
        if(hits = 0, 0, hits / support) AS recall_score,
        if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1,
        avg((target = (score > 0.5))::INTEGER) AS accuracy
    FROM (SELECT *, unnest([false, true]) AS class FROM usable_scores WHERE fold = 'test')
    GROUP BY run_id, class
)
SELECT run_id, report_line, precision_score, recall_score, f1, support, accuracy
FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(COLUMNS('_score|f1')), sum(support)::BIGINT, max(accuracy)
FROM classes
GROUP BY run_id
UNION ALL
SELECT
    run_id,
    'weighted avg',
    sum(COLUMNS('_score|f1') * support) / sum(support),
    sum(support)::BIGINT,
    max(accuracy)
FROM classes
GROUP BY run_id
