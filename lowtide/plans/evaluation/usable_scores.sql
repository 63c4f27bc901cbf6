SELECT run_id, fold, probability_positive AS score, target
FROM model_scores
WHERE target IS NOT NULL AND probability_positive BETWEEN 0 AND 1 AND fold IN ('train', 'test')
