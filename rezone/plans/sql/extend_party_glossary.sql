-- uses: sheet_vote_columns
SELECT party, label, min(period) AS first_period, max(period) AS last_period, count(DISTINCT file_id) AS sheets
FROM sheet_vote_columns
WHERE origin = 'yearly' AND party NOT IN (SELECT replacement FROM party_aliases UNION SELECT party FROM party_glossary)
GROUP BY ALL
