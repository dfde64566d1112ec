SELECT REGION_NAME, sum(ACTUAL_COST)::DECIMAL(38,6) AS ACTUAL_COST
FROM curated
WHERE dataset IN ('EPD', 'SCMD') AND YEAR_MONTH IN (SELECT YEAR_MONTH FROM last3) AND REGION_NAME IS NOT NULL
GROUP BY REGION_NAME
ORDER BY ACTUAL_COST DESC, REGION_NAME
