SELECT dataset, ym AS YEAR_MONTH,
       CASE WHEN regexp_full_match(ym, '[0-9]{4}(0[1-9]|1[0-2])') THEN strptime(ym || '01', '%Y%m%d')::DATE END AS month,
       sum(QUANTITY)::DECIMAL(38,6) AS QUANTITY, sum(ITEMS)::DECIMAL(38,6) AS ITEMS,
       sum(TOTAL_QUANTITY)::DECIMAL(38,6) AS TOTAL_QUANTITY, sum(NIC)::DECIMAL(38,6) AS NIC,
       sum(ACTUAL_COST)::DECIMAL(38,6) AS ACTUAL_COST
FROM (SELECT *, regexp_replace(YEAR_MONTH, '^\s+|\s+$', '', 'g') AS ym FROM curated)
GROUP BY dataset, ym
