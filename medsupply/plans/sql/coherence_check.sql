SELECT dataset, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE QUANTITY < 0 OR ITEMS < 0 OR TOTAL_QUANTITY < 0 OR NIC < 0 OR ACTUAL_COST < 0)::BIGINT AS negative_rows,
       count(*) FILTER (WHERE TOTAL_QUANTITY < QUANTITY)::BIGINT AS below_quantity,
       round_even(100.0 * count(*) FILTER (WHERE TOTAL_QUANTITY < QUANTITY) / count(*), 4) AS below_pct
FROM curated GROUP BY dataset
