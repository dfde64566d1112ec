, fc AS (SELECT DISTINCT dataset, regexp_replace(VMP_AMP, '^\s+|\s+$', '', 'g') AS code FROM curated WHERE VMP_AMP IS NOT NULL),
dc AS (SELECT DISTINCT regexp_replace(VMP_AMP, '^\s+|\s+$', '', 'g') AS code FROM cur_dim WHERE VMP_AMP IS NOT NULL),
j AS (SELECT fc.dataset, fc.code, fc.code IN (SELECT code FROM dc) AS common FROM fc)
SELECT dataset, count(*)::BIGINT AS fact_codes, (SELECT count(*) FROM dc)::BIGINT AS dim_codes,
       count(*) FILTER (WHERE common)::BIGINT AS common,
       count(*) FILTER (WHERE NOT common)::BIGINT AS unmatched,
       round_even(100.0 * count(*) FILTER (WHERE NOT common) / count(*), 2) AS unmatched_pct,
       round_even(100.0 - round_even(100.0 * count(*) FILTER (WHERE NOT common) / count(*), 2), 2) AS consistency_pct,
       coalesce(list_sort(list(code) FILTER (WHERE NOT common))[1:10], []::VARCHAR[]) AS unmatched_sample
FROM j GROUP BY dataset
