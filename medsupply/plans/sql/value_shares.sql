-- standalone
SELECT value, rows, round_even(100.0 * rows / sum(rows) OVER (), 1) AS pct FROM (
    SELECT DISPENSER_ACCOUNT_TYPE AS value, count(*)::BIGINT AS rows
    FROM dispensing_rows WHERE DISPENSER_ACCOUNT_TYPE IS NOT NULL GROUP BY 1)
ORDER BY rows DESC, value
