, codes_t AS (SELECT DISTINCT regexp_replace(BNF_CODE, '^\s+|\s+$', '', 'g') AS code FROM epd_int),
filled AS (
    SELECT x.release_file, count(*) AS n
    FROM codes_t c JOIN xwalk x ON x.BNF_CODE = CASE WHEN regexp_replace(c.code, '\.0$', '') IN ('nan', 'None', '') THEN NULL ELSE regexp_replace(c.code, '\.0$', '') END
    GROUP BY 1
),
ranked AS (
    SELECT release_file, row_number() OVER (ORDER BY date_key DESC, release_file)::INTEGER AS release_rank
    FROM (SELECT DISTINCT release_file, date_key FROM rel)
),
total AS (SELECT count(*) AS n FROM codes_t)
SELECT r.release_rank, r.release_file,
       ((SELECT n FROM total) - sum(coalesce(f.n, 0)) OVER (ORDER BY r.release_rank) + coalesce(f.n, 0))::BIGINT AS missing_before,
       coalesce(f.n, 0)::BIGINT AS newly_filled,
       (sum(coalesce(f.n, 0)) OVER (ORDER BY r.release_rank))::BIGINT AS cumulative_filled,
       (sum(coalesce(f.n, 0)) OVER (ORDER BY r.release_rank))::DOUBLE / (SELECT n FROM total) AS cumulative_share
FROM ranked r LEFT JOIN filled f USING (release_file)
ORDER BY r.release_rank
