-- uses: counted_votes, ordered_aliases
WITH RECURSIVE rewritten AS (
    SELECT party, sum(votes)::BIGINT AS votes, party AS sequential_party, party AS exact_party, 0 AS rules_fired, 0::BIGINT AS done
    FROM counted_votes
    GROUP BY party
    UNION ALL
    SELECT party, votes, replace(sequential_party, pattern, replacement), if(exact_party = pattern, replacement, exact_party),
           rules_fired + contains(sequential_party, pattern)::INT, step
    FROM rewritten JOIN ordered_aliases ON step = done + 1
)
SELECT * EXCLUDE (done), sequential_party != exact_party AS differs
FROM rewritten
WHERE done = (SELECT count(*) FROM ordered_aliases)
