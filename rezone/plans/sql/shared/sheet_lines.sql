-- Every decoded line of the yearly and the official sheets.
WITH yearly AS (
    SELECT *, substr(file_name, 4, 4)::INT AS period
    FROM result_sheets
    WHERE regexp_full_match(file_name, 'btw[0-9]{4}_kerg\.csv')
), sheets AS (
    SELECT 'yearly' AS origin, file_id, first_source_id AS first_id, period, content,
           CASE WHEN period <= 1990 THEN 'windows-1252' WHEN period < 2017 THEN 'iso-8859-1' ELSE 'utf-8' END AS encoding,
           if(period = 2021, 2, 5) AS preamble, if(period >= 2005, 3, 2) AS header_rows
    FROM yearly
    UNION ALL
    SELECT 'official', file_id, first_target_id, 2021, content, 'utf-8', 4, 2 FROM official_sheets
), digits AS (
    SELECT * EXCLUDE (content), regexp_replace(hex(content), '^EFBBBF', '') AS digits FROM sheets
), texts AS (
    SELECT * EXCLUDE (digits), array_to_string(
        CASE WHEN encoding = 'utf-8' THEN list_transform(
            regexp_extract_all(
                digits,
                '(?:[0-7].|(?:C[2-9A-F]|D.|E0[AB].|ED[89].|E[1-9ABCEF][89AB].'
                    || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].)[89AB].)+|..'),
            lambda run: CASE WHEN length(run) = 2 AND run >= '80' THEN chr(65533) ELSE decode(unhex(run)) END)
        ELSE list_transform(
            regexp_extract_all(digits, '..'),
            lambda pair: CASE WHEN encoding = 'windows-1252' AND pair BETWEEN '80' AND '9F'
                THEN substr('€�‚ƒ„…†‡ˆ‰Š‹Œ�Ž��‘’“”•–—˜™š›œ�žŸ', ('0x' || pair)::INT - 127, 1)
                ELSE chr(('0x' || pair)::INT) END)
        END, '') AS text
    FROM digits
    WHERE digits != ''
), split AS (
    SELECT * EXCLUDE (text), regexp_split_to_array(regexp_replace(text, '\r?\n$', ''), '\r?\n') AS lines FROM texts
)
SELECT * EXCLUDE (lines), generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM split
