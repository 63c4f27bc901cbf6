-- uses: parse_driver_names
SELECT * EXCLUDE (run_id, driver_no), min(driver_no) AS driver_no
FROM parse_driver_names
WHERE part_role <> 'invalid' AND run_id = (
    SELECT first(run_id ORDER BY time_of_training DESC NULLS LAST, run_id DESC) FROM model_runs
)
GROUP BY ALL
