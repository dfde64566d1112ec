, g AS (
    SELECT ICB_CODE, ICB_NAME, sum(TOTAL_QUANTITY)::DECIMAL(38,6) AS TOTAL_QUANTITY, sum(ACTUAL_COST)::DECIMAL(38,6) AS ACTUAL_COST
    FROM curated
    WHERE dataset = 'SCMD' AND YEAR_MONTH IN (SELECT YEAR_MONTH FROM last3) AND ICB_CODE IS NOT NULL
    GROUP BY 1, 2
)
SELECT * FROM (
    SELECT 'quantity' AS ranking, row_number() OVER (ORDER BY TOTAL_QUANTITY DESC, ICB_CODE, ICB_NAME)::INTEGER AS rank, * FROM g
    UNION ALL
    SELECT 'cost' AS ranking, row_number() OVER (ORDER BY ACTUAL_COST DESC, ICB_CODE, ICB_NAME)::INTEGER AS rank, * FROM g)
WHERE rank <= 10
