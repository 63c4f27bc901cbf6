-- uses: first_incidents
SELECT
    candidate.account_id,
    candidate.district_id,
    incident.account_id AS linked_account_id,
    incident_date AS linked_incident_date,
    t0,
    t1
FROM clean_accounts AS candidate
ASOF JOIN first_incidents AS incident
    ON candidate.district_id = incident.district_id AND candidate.account_id > incident.account_id
WHERE account_creation_date IS NOT NULL
    AND candidate.account_id NOT IN (SELECT account_id FROM first_incidents)
