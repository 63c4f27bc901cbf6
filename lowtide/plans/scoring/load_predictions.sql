-- uses: valid_results
SELECT * EXCLUDE (written_at)
FROM valid_results
