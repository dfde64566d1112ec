-- standalone
SELECT raw, CASE WHEN c IN ('nan', 'None', '') THEN NULL ELSE c END AS clean FROM (
    SELECT raw, regexp_replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '\.0$', '') AS c
    FROM (SELECT DISTINCT snomed_code AS raw FROM code_releases WHERE snomed_code IS NOT NULL))
