SELECT dataset, "column", distinct_values::BIGINT AS distinct_values, distinct_values <= 1 AS constant FROM (
    SELECT dataset, unnest([
        {'column': 'YEAR_MONTH', 'distinct_values': count(DISTINCT YEAR_MONTH)},
        {'column': 'REGION_NAME', 'distinct_values': count(DISTINCT REGION_NAME)},
        {'column': 'REGION_CODE', 'distinct_values': count(DISTINCT REGION_CODE)},
        {'column': 'ICB_NAME', 'distinct_values': count(DISTINCT ICB_NAME)},
        {'column': 'ICB_CODE', 'distinct_values': count(DISTINCT ICB_CODE)},
        {'column': 'VMP_AMP', 'distinct_values': count(DISTINCT VMP_AMP)},
        {'column': 'VMP_AMP_TYPE', 'distinct_values': count(DISTINCT VMP_AMP_TYPE)},
        {'column': 'QUANTITY', 'distinct_values': count(DISTINCT QUANTITY)},
        {'column': 'ITEMS', 'distinct_values': count(DISTINCT ITEMS)},
        {'column': 'TOTAL_QUANTITY', 'distinct_values': count(DISTINCT TOTAL_QUANTITY)},
        {'column': 'NIC', 'distinct_values': count(DISTINCT NIC)},
        {'column': 'ACTUAL_COST', 'distinct_values': count(DISTINCT ACTUAL_COST)},
        {'column': 'GenericShortage', 'distinct_values': count(DISTINCT GenericShortage)}
    ], recursive := true) FROM curated GROUP BY dataset)
