SELECT
    model_name,
    run_id,
    time_of_training,
    if(isnan(roc_auc_validation), NULL, roc_auc_validation) AS roc_auc_validation,
    coalesce(isnan(roc_auc_validation) OR roc_auc_validation < 0.7, true) AS retrain
FROM model_runs
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY time_of_training DESC NULLS LAST, run_id DESC
) = 1
