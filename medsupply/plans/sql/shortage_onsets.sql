, flags AS (
    SELECT dataset, VMP_AMP, month, max(GenericShortage) AS flag FROM (
        SELECT dataset, VMP_AMP, GenericShortage,
               CASE WHEN regexp_full_match(regexp_replace(YEAR_MONTH, '^\s+|\s+$', '', 'g'), '[0-9]{4}(0[1-9]|1[0-2])')
                    THEN strptime(regexp_replace(YEAR_MONTH, '^\s+|\s+$', '', 'g') || '01', '%Y%m%d')::DATE END AS month
        FROM curated WHERE VMP_AMP IS NOT NULL)
    WHERE month IS NOT NULL
    GROUP BY 1, 2, 3
),
marked AS (
    SELECT f.*, coalesce(p.flag = 1, false) AS prev
    FROM flags f LEFT JOIN flags p
      ON p.dataset = f.dataset AND p.VMP_AMP = f.VMP_AMP AND p.month = f.month - INTERVAL 1 MONTH
)
SELECT dataset, strftime(month, '%Y%m') AS YEAR_MONTH, month,
       count(*) FILTER (WHERE flag = 1)::BIGINT AS flagged_products,
       count(*) FILTER (WHERE flag = 1 AND NOT prev)::BIGINT AS new_in_shortage,
       count(*) FILTER (WHERE flag = 1 AND prev)::BIGINT AS continuing
FROM marked GROUP BY dataset, month
