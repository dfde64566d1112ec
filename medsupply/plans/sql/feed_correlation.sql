, mt AS (
    SELECT dataset, regexp_replace(YEAR_MONTH, '^\s+|\s+$', '', 'g') AS ym,
           sum(ACTUAL_COST)::DOUBLE AS cost, sum(NIC)::DOUBLE AS nic, sum(TOTAL_QUANTITY)::DOUBLE AS tq
    FROM curated GROUP BY 1, 2
),
pairs AS (
    SELECT 'epd_cost_pca_nic' AS pair, a.cost AS x, b.nic AS y FROM mt a JOIN mt b ON a.ym = b.ym AND a.dataset = 'EPD' AND b.dataset = 'PCA'
    UNION ALL
    SELECT 'epd_cost_scmd_cost', a.cost, b.cost FROM mt a JOIN mt b ON a.ym = b.ym AND a.dataset = 'EPD' AND b.dataset = 'SCMD'
    UNION ALL
    SELECT 'epd_quantity_scmd_quantity', a.tq, b.tq FROM mt a JOIN mt b ON a.ym = b.ym AND a.dataset = 'EPD' AND b.dataset = 'SCMD'
)
SELECT p.pair, count(x)::BIGINT AS months,
       CASE WHEN count(x) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
            ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM (VALUES ('epd_cost_pca_nic'), ('epd_cost_scmd_cost'), ('epd_quantity_scmd_quantity')) names(pair)
LEFT JOIN pairs p USING (pair)
GROUP BY p.pair
