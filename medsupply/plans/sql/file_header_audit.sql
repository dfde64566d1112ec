-- standalone
WITH counts AS (
    SELECT 'EPD' AS feed, file_id, count(*) AS n FROM prescribing_rows GROUP BY file_id
    UNION ALL SELECT 'PCA', file_id, count(*) FROM dispensing_rows GROUP BY file_id
    UNION ALL SELECT 'SCMD', file_id, count(*) FROM hospital_rows GROUP BY file_id
),
interim AS (
    SELECT 'EPD' AS feed, ['YEAR_MONTH', 'REGION_NAME', 'REGION_CODE', 'ICB_NAME', 'ICB_CODE', 'BNF_CODE', 'QUANTITY', 'ITEMS', 'TOTAL_QUANTITY', 'ADQUSAGE', 'NIC', 'ACTUAL_COST'] AS cols
    UNION ALL SELECT 'PCA', ['YEAR_MONTH', 'REGION_NAME', 'REGION_CODE', 'ICB_NAME', 'ICB_CODE', 'BNF_CODE', 'QUANTITY', 'ITEMS', 'TOTAL_QUANTITY', 'ADQUSAGE', 'NIC', 'ACTUAL_COST']
    UNION ALL SELECT 'SCMD', ['YEAR_MONTH', 'ODSCode', 'VMP_Code', 'QUANTITY', 'ITEMS', 'TOTAL_QUANTITY', 'ADQUSAGE', 'NIC', 'ACTUAL_COST']
)
SELECT f.file_id, f.feed, f.file_name, coalesce(c.n, 0)::BIGINT AS raw_row_count, f.header AS present_columns,
       list_filter(i.cols, lambda x: NOT list_contains(f.header, x)) AS columns_added,
       list_filter(f.header, lambda x: NOT list_contains(i.cols, x)) AS columns_dropped
FROM feed_files f
JOIN interim i ON i.feed = f.feed
LEFT JOIN counts c ON c.feed = f.feed AND c.file_id = f.file_id
