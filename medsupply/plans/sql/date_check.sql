-- standalone
WITH v AS (
    SELECT 'prescribing_rows' AS "table", YEAR_MONTH AS v FROM prescribing_rows WHERE YEAR_MONTH IS NOT NULL
    UNION ALL SELECT 'dispensing_rows', YEAR_MONTH FROM dispensing_rows WHERE YEAR_MONTH IS NOT NULL
    UNION ALL SELECT 'hospital_rows', YEAR_MONTH FROM hospital_rows WHERE YEAR_MONTH IS NOT NULL
),
t AS (SELECT * FROM (VALUES ('prescribing_rows'), ('dispensing_rows'), ('hospital_rows')) x("table"))
SELECT t."table", count(v.v)::BIGINT AS non_null,
       count(*) FILTER (WHERE regexp_full_match(regexp_replace(v.v, '^\s+|\s+$', '', 'g'), '[0-9]{4}(0[1-9]|1[0-2])'))::BIGINT AS valid,
       round_even(100.0 * count(*) FILTER (WHERE regexp_full_match(regexp_replace(v.v, '^\s+|\s+$', '', 'g'), '[0-9]{4}(0[1-9]|1[0-2])')) / nullif(count(v.v), 0), 2) AS valid_pct,
       coalesce(list_sort(list(DISTINCT v.v) FILTER (WHERE NOT regexp_full_match(regexp_replace(v.v, '^\s+|\s+$', '', 'g'), '[0-9]{4}(0[1-9]|1[0-2])')))[1:5], []::VARCHAR[]) AS bad_examples
FROM t LEFT JOIN v ON v."table" = t."table"
GROUP BY t."table"
