, prescribed AS (
    SELECT VMP_AMP, REGION_CODE, strptime(trim(YEAR_MONTH, E' \t\n\x0b\x0c\r') || '01', '%Y%m%d')::DATE AS month, ITEMS
    FROM curated
    WHERE dataset = 'EPD' AND VMP_AMP IS NOT NULL AND regexp_full_match(trim(YEAR_MONTH, E' \t\n\x0b\x0c\r'), '[0-9]{4}(0[1-9]|1[0-2])')
),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month, min(month) AS first FROM prescribed
),
filled AS (
    SELECT s.VMP_AMP, s.REGION_CODE, c.month, c.first, coalesce(sum(p.ITEMS), 0)::DECIMAL(38,6) AS items
    FROM (SELECT DISTINCT VMP_AMP, REGION_CODE FROM prescribed) s CROSS JOIN calendar c
    LEFT JOIN prescribed p ON p.VMP_AMP = s.VMP_AMP AND p.REGION_CODE IS NOT DISTINCT FROM s.REGION_CODE AND p.month = c.month
    GROUP BY 1, 2, 3, 4
),
levels AS (
    SELECT *, avg(items::DOUBLE) OVER w AS usual, min(items) OVER w < max(items) OVER w AS varied, stddev_samp(items::DOUBLE) OVER w AS spread
    FROM filled WINDOW w AS (PARTITION BY VMP_AMP, REGION_CODE ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT VMP_AMP, REGION_CODE, month, items, usual, CASE WHEN varied THEN (items::DOUBLE - usual) / spread END AS surge
FROM levels WHERE month >= first + INTERVAL 12 MONTH
