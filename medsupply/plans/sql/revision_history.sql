-- standalone
WITH cost AS (
    SELECT 'EPD' AS feed, YEAR_MONTH, file_id, ACTUAL_COST AS cost FROM prescribing_rows
    UNION ALL SELECT 'PCA', YEAR_MONTH, file_id, NIC FROM dispensing_rows
    UNION ALL SELECT 'SCMD', YEAR_MONTH, file_id, INDICATIVE_COST FROM hospital_rows
),
added AS (
    SELECT c.feed, c.YEAR_MONTH, c.file_id, f.delivered_at, count(*)::BIGINT AS rows_added,
           sum(coalesce(TRY_CAST(trim(cost, E' \t\n\x0b\x0c\r') AS DECIMAL(38,6)), 0))::DECIMAL(38,6) AS cost_added
    FROM cost c JOIN feed_files f ON f.file_id = c.file_id GROUP BY 1, 2, 3, 4
),
running AS (
    SELECT a.*, (SELECT sum(b.cost_added) FROM added b
                 WHERE b.feed = a.feed AND b.YEAR_MONTH = a.YEAR_MONTH
                   AND (b.delivered_at, b.file_id) <= (a.delivered_at, a.file_id))::DECIMAL(38,6) AS cost_so_far,
           sum(cost_added) OVER (PARTITION BY feed, YEAR_MONTH) AS total
    FROM added a
)
SELECT feed, YEAR_MONTH, file_id, delivered_at, rows_added, cost_added, cost_so_far,
       CASE WHEN total <> 0 THEN cost_so_far::DOUBLE / total::DOUBLE END AS share_known
FROM running
