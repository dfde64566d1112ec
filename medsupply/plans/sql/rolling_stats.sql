SELECT dataset, VMP_AMP, month, value,
       CASE WHEN count(*) OVER w = 3 THEN avg(value) OVER w END AS rolling_mean,
       CASE WHEN count(*) OVER w = 3 THEN stddev_samp(value) OVER w END AS rolling_std
FROM series
WINDOW w AS (PARTITION BY dataset, VMP_AMP ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
