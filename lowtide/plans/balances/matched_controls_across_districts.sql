-- uses: first_incidents
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY district_id, account_id) AS place
    FROM clean_accounts
    LEFT JOIN first_incidents USING (account_id, district_id)
    WHERE district_id IS NOT NULL
)
SELECT
    candidate.account_id,
    candidate.district_id,
    incident.account_id AS linked_account_id,
    incident.district_id AS linked_district_id,
    incident.incident_date AS linked_incident_date,
    incident.t0,
    incident.t1
FROM placed AS candidate
ASOF JOIN (SELECT * FROM placed WHERE incident_date IS NOT NULL) AS incident
    ON candidate.place > incident.place
WHERE candidate.incident_date IS NULL AND candidate.account_creation_date IS NOT NULL
