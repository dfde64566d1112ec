SELECT dataset, count(*)::BIGINT AS rows,
       (count(*) - count(DISTINCT (YEAR_MONTH, REGION_NAME, REGION_CODE, ICB_NAME, ICB_CODE, VMP_AMP, VMP_AMP_TYPE, QUANTITY, ITEMS, TOTAL_QUANTITY, NIC, ACTUAL_COST, GenericShortage)))::BIGINT AS row_surplus,
       (count(*) - count(DISTINCT (YEAR_MONTH, REGION_NAME, REGION_CODE, ICB_NAME, ICB_CODE, VMP_AMP, VMP_AMP_TYPE)))::BIGINT AS key_surplus
FROM curated GROUP BY dataset
