-- The alias rules, numbered without gaps.
SELECT row_number() OVER (ORDER BY rule_no) AS step, pattern, replacement
FROM party_aliases
