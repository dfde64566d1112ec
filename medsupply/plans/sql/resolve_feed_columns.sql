-- standalone
WITH aliases(feed, pos, interim_column, a1, a2) AS (VALUES
    ('EPD', 1, 'YEAR_MONTH', 'YEAR_MONTH', NULL), ('EPD', 2, 'REGION_NAME', 'REGION_NAME', 'REGIONAL_OFFICE_NAME'),
    ('EPD', 3, 'REGION_CODE', 'REGION_CODE', 'REGIONAL_OFFICE_CODE'), ('EPD', 4, 'ICB_NAME', 'ICB_NAME', NULL),
    ('EPD', 5, 'ICB_CODE', 'ICB_CODE', NULL), ('EPD', 6, 'BNF_CODE', 'BNF_CODE', 'BNF_PRESENTATION_CODE'),
    ('PCA', 1, 'YEAR_MONTH', 'YEAR_MONTH', NULL), ('PCA', 2, 'REGION_NAME', 'REGION_NAME', 'REGIONAL_OFFICE_NAME'),
    ('PCA', 3, 'REGION_CODE', 'REGION_CODE', 'REGIONAL_OFFICE_CODE'), ('PCA', 4, 'ICB_NAME', 'ICB_NAME', NULL),
    ('PCA', 5, 'ICB_CODE', 'ICB_CODE', NULL), ('PCA', 6, 'BNF_CODE', 'BNF_CODE', 'BNF_PRESENTATION_CODE'),
    ('SCMD', 1, 'YEAR_MONTH', 'YEAR_MONTH', NULL), ('SCMD', 2, 'ODSCode', 'ODS_CODE', NULL),
    ('SCMD', 3, 'VMP_Code', 'VMP_SNOMED_CODE', NULL)
),
measures(pos, interim_column, a1, a2) AS (VALUES
    (11, 'QUANTITY', 'QUANTITY', NULL), (12, 'ITEMS', 'ITEMS', NULL),
    (13, 'TOTAL_QUANTITY', 'TOTAL_QUANTITY', 'TOTAL_QUANITY_IN_VMP_UNIT'), (14, 'ADQUSAGE', 'ADQUSAGE', NULL),
    (15, 'NIC', 'NIC', NULL), (16, 'ACTUAL_COST', 'ACTUAL_COST', 'INDICATIVE_COST')
),
all_cols AS (
    SELECT feed, interim_column, a1, a2 FROM aliases
    UNION ALL SELECT f.feed, m.interim_column, m.a1, m.a2 FROM measures m, (VALUES ('EPD'), ('PCA'), ('SCMD')) f(feed)
)
SELECT f.file_id, a.interim_column,
       CASE WHEN list_contains(f.header, a.a1) THEN a.a1 WHEN list_contains(f.header, a.a2) THEN a.a2 END AS source_column
FROM feed_files f JOIN all_cols a ON a.feed = f.feed
