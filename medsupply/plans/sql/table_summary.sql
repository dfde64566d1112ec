, m AS (
    SELECT dataset, count(*) AS rows,
      (count(*) FILTER (WHERE YEAR_MONTH IS NULL OR regexp_replace(YEAR_MONTH, '^\s+|\s+$', '', 'g') = '') > 0)::INT
    + (count(*) FILTER (WHERE REGION_NAME IS NULL OR regexp_replace(REGION_NAME, '^\s+|\s+$', '', 'g') = '') > 0)::INT
    + (count(*) FILTER (WHERE REGION_CODE IS NULL OR regexp_replace(REGION_CODE, '^\s+|\s+$', '', 'g') = '') > 0)::INT
    + (count(*) FILTER (WHERE ICB_NAME IS NULL OR regexp_replace(ICB_NAME, '^\s+|\s+$', '', 'g') = '') > 0)::INT
    + (count(*) FILTER (WHERE ICB_CODE IS NULL OR regexp_replace(ICB_CODE, '^\s+|\s+$', '', 'g') = '') > 0)::INT
    + (count(*) FILTER (WHERE VMP_AMP IS NULL OR regexp_replace(VMP_AMP, '^\s+|\s+$', '', 'g') = '') > 0)::INT
    + (count(*) FILTER (WHERE VMP_AMP_TYPE IS NULL OR regexp_replace(VMP_AMP_TYPE, '^\s+|\s+$', '', 'g') = '') > 0)::INT
    + (count(*) FILTER (WHERE QUANTITY IS NULL) > 0)::INT
    + (count(*) FILTER (WHERE ITEMS IS NULL) > 0)::INT
    + (count(*) FILTER (WHERE TOTAL_QUANTITY IS NULL) > 0)::INT
    + (count(*) FILTER (WHERE NIC IS NULL) > 0)::INT
    + (count(*) FILTER (WHERE ACTUAL_COST IS NULL) > 0)::INT
    + (count(*) FILTER (WHERE GenericShortage IS NULL) > 0)::INT AS columns_with_missing
    FROM curated GROUP BY dataset
)
SELECT dataset, rows::BIGINT AS rows, 13 AS columns, columns_with_missing::INTEGER AS columns_with_missing FROM m
