SELECT REGION_NAME, count(*)::BIGINT AS rows, 100.0 * avg(GenericShortage) AS shortage_rate
FROM curated
WHERE dataset IN ('EPD', 'SCMD') AND YEAR_MONTH IN (SELECT YEAR_MONTH FROM last3) AND REGION_NAME IS NOT NULL
GROUP BY REGION_NAME
ORDER BY shortage_rate DESC, REGION_NAME
