-- uses: results_with_official
-- instead of counted_votes: harmonize_result_sheets
SELECT * EXCLUDE (ballot) FROM results_with_official WHERE ballot = 'zweitstimmen'
