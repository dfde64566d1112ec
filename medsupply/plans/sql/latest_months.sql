SELECT dataset, rank, YEAR_MONTH FROM (
    SELECT dataset, YEAR_MONTH, row_number() OVER (PARTITION BY dataset ORDER BY YEAR_MONTH DESC)::INTEGER AS rank
    FROM (SELECT DISTINCT dataset, YEAR_MONTH FROM curated WHERE YEAR_MONTH IS NOT NULL))
WHERE rank <= 3
