-- uses: training_core
SELECT
    account_id,
    target,
    outcome_date,
    CASE
        WHEN outcome_date < DATE '1997-01-01' THEN 'train'
        WHEN outcome_date < DATE '1997-01-01' + 90 THEN 'dark'
        ELSE 'test'
    END AS fold
FROM training_core
JOIN (
    SELECT account_id, incident_date AS outcome_date FROM first_incidents
    UNION ALL SELECT account_id, linked_incident_date FROM matched_controls
) USING (account_id)
