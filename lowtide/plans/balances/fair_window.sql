-- uses: first_incidents, matched_controls
SELECT * EXCLUDE (trans_id, t0, t1)
FROM balance_preprocessing
JOIN (
    SELECT account_id, district_id, t0, t1 FROM first_incidents
    UNION ALL SELECT account_id, district_id, t0, t1 FROM matched_controls
) USING (account_id)
WHERE balance_date BETWEEN t0 AND t1
