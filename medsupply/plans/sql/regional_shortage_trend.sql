SELECT REGION_NAME, YEAR_MONTH, count(*)::BIGINT AS rows, 100.0 * avg(GenericShortage) AS shortage_rate
FROM curated
WHERE dataset IN ('EPD', 'SCMD') AND REGION_NAME IS NOT NULL
GROUP BY REGION_NAME, YEAR_MONTH
