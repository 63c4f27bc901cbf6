-- uses: usable_scores
SELECT DISTINCT
    run_id,
    fold,
    score AS threshold,
    count(*) FILTER (target) OVER at_least AS tp,
    count(*) FILTER (NOT target) OVER at_least AS fp,
    tp / nullif(count(*) FILTER (target) OVER whole, 0) AS tpr,
    fp / nullif(count(*) FILTER (NOT target) OVER whole, 0) AS fpr
FROM usable_scores
WINDOW whole AS (PARTITION BY run_id, fold), at_least AS (whole ORDER BY score DESC)
