SELECT dataset, measure, count(*) FILTER (WHERE v < 0)::BIGINT AS negative, count(*) FILTER (WHERE v = 0)::BIGINT AS zero,
       count(*) FILTER (WHERE v IS NULL)::BIGINT AS nulls
FROM (SELECT dataset, unnest([{'measure': 'QUANTITY', 'v': QUANTITY}, {'measure': 'ITEMS', 'v': ITEMS},
                               {'measure': 'TOTAL_QUANTITY', 'v': TOTAL_QUANTITY}, {'measure': 'NIC', 'v': NIC},
                               {'measure': 'ACTUAL_COST', 'v': ACTUAL_COST}], recursive := true) FROM curated)
GROUP BY 1, 2
