WITH spelt AS (
    SELECT DISTINCT zone_name, string_split(regexp_replace(zone_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS letters,
           translate(lower(zone_name), '| àáâãåçèéêëìíîïñòóôõøùúûýÿ', '__aaaaaceeeeiiiinooooouuuyy') AS plain,
           replace(replace(replace(replace(replace(plain, 'ä', 'a|e'), 'ö', 'o|e'), 'ü', 'u|e'), 'ß', 's|s'), 'æ', 'ae') AS long,
           regexp_replace(regexp_replace(long, '[^a-z0-9_|\s\v]', '', 'g'), '_+', '_', 'g') AS marked
    FROM zone_reports
    WHERE zone_name IS NOT NULL
)
SELECT zone_name,
       array_to_string(list_transform(
           letters, lambda letter, i: if(i > 1 AND regexp_matches(letters[i - 1], '[\pL\p{Nd}\pM]'), lower(letter), upper(letter))
       ), '') AS clean_name,
       replace(marked, '|', '') AS slug, marked AS search_slug
FROM spelt
