-- uses: training_core, clean_districts
WITH reached AS (
    SELECT account_id, bool_or(is_primary) AS was_primary, bool_or(target) AS was_distressed
    FROM balance_preprocessing
    GROUP BY account_id
)
SELECT
    district_id,
    district_name,
    region,
    count(*) AS n_accounts,
    count(*) FILTER (was_primary) AS n_primary,
    count(*) FILTER (was_distressed) AS n_distressed,
    count(*) FILTER (target) AS n_positive,
    count(*) FILTER (NOT target) AS n_negative,
    n_distressed / nullif(n_primary, 0) AS distress_rate
FROM bank_account
LEFT JOIN clean_districts USING (district_id)
LEFT JOIN reached USING (account_id)
LEFT JOIN training_core USING (account_id)
WHERE district_id IS NOT NULL
GROUP BY district_id, district_name, region
