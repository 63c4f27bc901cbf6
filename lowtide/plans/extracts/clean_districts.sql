SELECT
    a1 AS district_id,
    lower(a2) AS district_name,
    lower(a3) AS region,
    a4 AS num_inhabitants,
    a10 AS ratio_urban,
    a11 AS average_salary
FROM bank_district
