-- The estimates, with all of 2021 replaced by the official rows.
-- uses: reallocate_results, harmonize_official_sheets
SELECT * FROM reallocate_results WHERE period != 2021
UNION ALL BY NAME
SELECT * FROM harmonize_official_sheets
