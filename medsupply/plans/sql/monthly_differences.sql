SELECT dataset, VMP_AMP, month, value, diff FROM (
    SELECT *, value - lag(value) OVER (PARTITION BY dataset, VMP_AMP ORDER BY month) AS diff,
           row_number() OVER (PARTITION BY dataset, VMP_AMP ORDER BY month) AS i
    FROM series)
WHERE i > 1
