-- standalone
WITH r AS (
    SELECT release_file, max(modified_at) AS modified_at,
           CASE WHEN regexp_extract(release_file, '(20[0-9]{6})', 1) = '' THEN '00000000'
                ELSE regexp_extract(release_file, '(20[0-9]{6})', 1) END AS date_key
    FROM code_releases GROUP BY release_file
)
SELECT release_file, date_key, modified_at,
       row_number() OVER (ORDER BY date_key DESC, release_file)::INTEGER AS rank_by_name,
       row_number() OVER (ORDER BY modified_at DESC NULLS LAST, release_file)::INTEGER AS rank_by_mtime
FROM r
