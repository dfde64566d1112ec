, pts AS (SELECT * FROM series WHERE value IS NOT NULL),
b AS (SELECT dataset, VMP_AMP, min(month) AS lo, max(month) AS hi FROM pts GROUP BY 1, 2),
grid AS (
    SELECT dataset, VMP_AMP, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM b
)
SELECT g.dataset, g.VMP_AMP, g.month,
       coalesce(p.value, last_value(p.value IGNORE NULLS) OVER (PARTITION BY g.dataset, g.VMP_AMP ORDER BY g.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS value,
       p.value IS NULL AS filled
FROM grid g LEFT JOIN pts p ON p.dataset = g.dataset AND p.VMP_AMP = g.VMP_AMP AND p.month = g.month
