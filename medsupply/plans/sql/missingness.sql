, long AS (
    SELECT dataset, col AS "column", count(*) FILTER (WHERE missing) AS missing, count(*) AS rows FROM (
        SELECT dataset, unnest([
            {'col': 'YEAR_MONTH', 'missing': YEAR_MONTH IS NULL OR regexp_replace(YEAR_MONTH, '^\s+|\s+$', '', 'g') = ''},
            {'col': 'REGION_NAME', 'missing': REGION_NAME IS NULL OR regexp_replace(REGION_NAME, '^\s+|\s+$', '', 'g') = ''},
            {'col': 'REGION_CODE', 'missing': REGION_CODE IS NULL OR regexp_replace(REGION_CODE, '^\s+|\s+$', '', 'g') = ''},
            {'col': 'ICB_NAME', 'missing': ICB_NAME IS NULL OR regexp_replace(ICB_NAME, '^\s+|\s+$', '', 'g') = ''},
            {'col': 'ICB_CODE', 'missing': ICB_CODE IS NULL OR regexp_replace(ICB_CODE, '^\s+|\s+$', '', 'g') = ''},
            {'col': 'VMP_AMP', 'missing': VMP_AMP IS NULL OR regexp_replace(VMP_AMP, '^\s+|\s+$', '', 'g') = ''},
            {'col': 'VMP_AMP_TYPE', 'missing': VMP_AMP_TYPE IS NULL OR regexp_replace(VMP_AMP_TYPE, '^\s+|\s+$', '', 'g') = ''},
            {'col': 'QUANTITY', 'missing': QUANTITY IS NULL},
            {'col': 'ITEMS', 'missing': ITEMS IS NULL},
            {'col': 'TOTAL_QUANTITY', 'missing': TOTAL_QUANTITY IS NULL},
            {'col': 'NIC', 'missing': NIC IS NULL},
            {'col': 'ACTUAL_COST', 'missing': ACTUAL_COST IS NULL},
            {'col': 'GenericShortage', 'missing': GenericShortage IS NULL}
        ], recursive := true) FROM curated)
    GROUP BY 1, 2
)
SELECT dataset, "column", missing::BIGINT AS missing, round_even(100.0 * missing / rows, 2) AS pct
FROM long WHERE missing > 0 ORDER BY missing DESC, "column"
