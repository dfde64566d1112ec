, releases AS (
    SELECT release_file, row_number() OVER (ORDER BY date_key, release_file DESC) AS place
    FROM (SELECT DISTINCT release_file, date_key FROM rel)
),
codes_ever AS (SELECT DISTINCT bnf FROM winners),
meaning AS (
    SELECT c.bnf, r.place, r.release_file, w.code, w.lvl,
           lag(w.code) OVER o IS DISTINCT FROM w.code OR lag(w.lvl) OVER o IS DISTINCT FROM w.lvl AS changed
    FROM codes_ever c CROSS JOIN releases r
    LEFT JOIN winners w ON w.bnf = c.bnf AND w.release_file = r.release_file
    WINDOW o AS (PARTITION BY c.bnf ORDER BY r.place)
),
runs AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY bnf ORDER BY place) AS run FROM meaning)
SELECT bnf AS BNF_CODE, arg_min(release_file, place) AS first_release, arg_max(release_file, place) AS last_release,
       any_value(code) AS VMP_AMP, any_value(lvl) AS VMP_AMP_TYPE, count(*)::BIGINT AS releases,
       max(place) = (SELECT max(place) FROM releases) AS is_current
FROM runs WHERE code IS NOT NULL GROUP BY bnf, run
