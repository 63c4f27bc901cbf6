SELECT account_id, target, if(isfinite(COLUMNS('^f_f_')), COLUMNS('^f_f_'), -1)
FROM feature_archive
