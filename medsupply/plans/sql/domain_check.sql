, v AS (
    SELECT dataset, 'VMP_AMP_TYPE' AS "column", VMP_AMP_TYPE AS value, VMP_AMP_TYPE NOT IN ('VMP') AS unknown FROM curated WHERE VMP_AMP_TYPE IS NOT NULL
    UNION ALL
    SELECT dataset, 'GenericShortage', GenericShortage::VARCHAR, GenericShortage::VARCHAR NOT IN ('0', '1') FROM curated WHERE GenericShortage IS NOT NULL
)
SELECT dataset, "column", count(DISTINCT value)::BIGINT AS distinct_values,
       coalesce(list_sort(list(DISTINCT value) FILTER (WHERE unknown)), []::VARCHAR[]) AS unknown_values,
       count(*) FILTER (WHERE unknown)::BIGINT AS unknown_rows
FROM v GROUP BY 1, 2
