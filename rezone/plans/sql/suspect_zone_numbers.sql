-- uses: successive_vintage_crosswalk
WITH heirs AS (
    SELECT * FROM successive_vintage_crosswalk WHERE from_fraction > 0.5
)
SELECT a.vintage, a.source_id, b.source_id AS other_source_id, a.next_vintage, a.population + b.population AS population
FROM heirs a JOIN heirs b ON a.vintage = b.vintage AND a.next_source_id = b.source_id AND b.next_source_id = a.source_id
WHERE a.source_id < b.source_id
