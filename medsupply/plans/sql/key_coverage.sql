, k AS (
    SELECT DISTINCT dataset, regexp_replace(VMP_AMP, '^\s+|\s+$', '', 'g') AS code, regexp_replace(VMP_AMP_TYPE, '^\s+|\s+$', '', 'g') AS level
    FROM curated WHERE VMP_AMP IS NOT NULL
),
d AS (
    SELECT DISTINCT regexp_replace(VMP_AMP, '^\s+|\s+$', '', 'g') AS code, regexp_replace(VMP_AMP_TYPE, '^\s+|\s+$', '', 'g') AS level FROM cur_dim
),
j AS (
    SELECT k.dataset, k.code, EXISTS (SELECT 1 FROM d WHERE d.code = k.code AND d.level IS NOT DISTINCT FROM k.level) AS matched FROM k
)
SELECT dataset, count(*)::BIGINT AS keys, count(*) FILTER (WHERE matched)::BIGINT AS matched,
       round_even(100.0 * count(*) FILTER (WHERE matched) / count(*), 2) AS matched_pct,
       coalesce(list_sort(list(DISTINCT code) FILTER (WHERE NOT matched))[1:10], []::VARCHAR[]) AS missing_sample
FROM j GROUP BY dataset
