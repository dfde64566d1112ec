-- The medicines pipeline as DuckDB common table expressions: ingest, harmonise,
-- product dimension and curation, stated independently of the Spark plans.
-- Query files append a final SELECT (or further CTEs after a leading comma).
WITH
rel AS (
    SELECT release_file, row_pos,
           upper(regexp_replace(level, '^\s+|\s+$', '', 'g')) AS lvl,
           CASE WHEN b IN ('nan', 'None', '') THEN NULL ELSE b END AS bnf,
           CASE WHEN s IN ('nan', 'None', '') THEN NULL ELSE s END AS code,
           CASE WHEN regexp_extract(release_file, '(20[0-9]{6})', 1) = '' THEN '00000000'
                ELSE regexp_extract(release_file, '(20[0-9]{6})', 1) END AS date_key
    FROM (SELECT *,
                 regexp_replace(regexp_replace(bnf_code, '^\s+|\s+$', '', 'g'), '\.0$', '') AS b,
                 regexp_replace(regexp_replace(snomed_code, '^\s+|\s+$', '', 'g'), '\.0$', '') AS s
          FROM code_releases)
),
winners AS (
    SELECT release_file, date_key, bnf, code, lvl FROM (
        SELECT *, row_number() OVER (PARTITION BY release_file, bnf
                                     ORDER BY (lvl <> 'VMP'), code IS NULL, code) AS rn
        FROM rel WHERE bnf IS NOT NULL AND lvl IN ('VMP', 'AMP'))
    WHERE rn = 1
),
xwalk AS (
    SELECT bnf AS BNF_CODE, code AS VMP_AMP, lvl AS VMP_AMP_TYPE, release_file FROM (
        SELECT *, row_number() OVER (PARTITION BY bnf ORDER BY date_key DESC, release_file) AS rn
        FROM winners WHERE code IS NOT NULL)
    WHERE rn = 1
),
epd_int AS (
    SELECT coalesce(YEAR_MONTH, '') AS YEAR_MONTH,
           coalesce(REGION_NAME, REGIONAL_OFFICE_NAME, '') AS REGION_NAME,
           coalesce(REGION_CODE, REGIONAL_OFFICE_CODE, '') AS REGION_CODE,
           coalesce(ICB_NAME, '') AS ICB_NAME,
           coalesce(ICB_CODE, '') AS ICB_CODE,
           coalesce(BNF_CODE, '') AS BNF_CODE,
           sum(coalesce(TRY_CAST(regexp_replace(QUANTITY, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0))::DECIMAL(38,6) AS QUANTITY,
           sum(coalesce(TRY_CAST(regexp_replace(ITEMS, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0))::DECIMAL(38,6) AS ITEMS,
           sum(coalesce(TRY_CAST(regexp_replace(TOTAL_QUANTITY, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0))::DECIMAL(38,6) AS TOTAL_QUANTITY,
           sum(coalesce(TRY_CAST(regexp_replace(ADQUSAGE, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0))::DECIMAL(38,6) AS ADQUSAGE,
           sum(coalesce(TRY_CAST(regexp_replace(NIC, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0))::DECIMAL(38,6) AS NIC,
           sum(coalesce(TRY_CAST(regexp_replace(ACTUAL_COST, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0))::DECIMAL(38,6) AS ACTUAL_COST
    FROM prescribing_rows
    GROUP BY 1, 2, 3, 4, 5, 6
),
pca_int AS (
    SELECT coalesce(YEAR_MONTH, '') AS YEAR_MONTH,
           coalesce(REGION_NAME, '') AS REGION_NAME,
           coalesce(REGION_CODE, '') AS REGION_CODE,
           coalesce(ICB_NAME, '') AS ICB_NAME,
           coalesce(ICB_CODE, '') AS ICB_CODE,
           coalesce(BNF_PRESENTATION_CODE, '') AS BNF_CODE,
           0::DECIMAL(38,6) AS QUANTITY,
           sum(coalesce(TRY_CAST(regexp_replace(ITEMS, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0))::DECIMAL(38,6) AS ITEMS,
           sum(coalesce(TRY_CAST(regexp_replace(TOTAL_QUANTITY, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0))::DECIMAL(38,6) AS TOTAL_QUANTITY,
           0::DECIMAL(38,6) AS ADQUSAGE,
           sum(coalesce(TRY_CAST(regexp_replace(NIC, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0))::DECIMAL(38,6) AS NIC,
           0::DECIMAL(38,6) AS ACTUAL_COST
    FROM dispensing_rows
    GROUP BY 1, 2, 3, 4, 5, 6
),
scmd_int AS (
    SELECT coalesce(YEAR_MONTH, '') AS YEAR_MONTH,
           coalesce(ODS_CODE, '') AS ODSCode,
           coalesce(VMP_SNOMED_CODE, '') AS VMP_Code,
           0::DECIMAL(38,6) AS QUANTITY,
           0::DECIMAL(38,6) AS ITEMS,
           sum(coalesce(TRY_CAST(regexp_replace(TOTAL_QUANITY_IN_VMP_UNIT, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0))::DECIMAL(38,6) AS TOTAL_QUANTITY,
           0::DECIMAL(38,6) AS ADQUSAGE,
           0::DECIMAL(38,6) AS NIC,
           sum(coalesce(TRY_CAST(regexp_replace(INDICATIVE_COST, '^\s+|\s+$', '', 'g') AS DECIMAL(38,6)), 0))::DECIMAL(38,6) AS ACTUAL_COST
    FROM hospital_rows
    GROUP BY 1, 2, 3
),
epd_tr AS (
    SELECT e.*, x.VMP_AMP, x.VMP_AMP_TYPE
    FROM (SELECT YEAR_MONTH, REGION_NAME, REGION_CODE, ICB_NAME, ICB_CODE,
                 regexp_replace(BNF_CODE, '^\s+|\s+$', '', 'g') AS BNF_CODE,
                 QUANTITY, ITEMS, TOTAL_QUANTITY, ADQUSAGE, NIC, ACTUAL_COST FROM epd_int) e
    LEFT JOIN xwalk x ON x.BNF_CODE = regexp_replace(e.BNF_CODE, '\.0$', '')
),
pca_tr AS (
    SELECT e.*, x.VMP_AMP, x.VMP_AMP_TYPE
    FROM (SELECT YEAR_MONTH, REGION_NAME, REGION_CODE, ICB_NAME, ICB_CODE,
                 regexp_replace(BNF_CODE, '^\s+|\s+$', '', 'g') AS BNF_CODE,
                 QUANTITY, ITEMS, TOTAL_QUANTITY, ADQUSAGE, NIC, ACTUAL_COST FROM pca_int) e
    LEFT JOIN xwalk x ON x.BNF_CODE = regexp_replace(e.BNF_CODE, '\.0$', '')
),
epd_h AS (
    SELECT YEAR_MONTH, REGION_NAME, REGION_CODE, ICB_NAME, ICB_CODE, VMP_AMP, VMP_AMP_TYPE,
           sum(QUANTITY)::DECIMAL(38,6) AS QUANTITY, sum(ITEMS)::DECIMAL(38,6) AS ITEMS,
           sum(TOTAL_QUANTITY)::DECIMAL(38,6) AS TOTAL_QUANTITY, sum(NIC)::DECIMAL(38,6) AS NIC,
           sum(ACTUAL_COST)::DECIMAL(38,6) AS ACTUAL_COST
    FROM epd_tr WHERE VMP_AMP IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6, 7
),
pca_h AS (
    SELECT YEAR_MONTH, REGION_NAME, REGION_CODE, ICB_NAME, ICB_CODE, VMP_AMP, VMP_AMP_TYPE,
           sum(QUANTITY)::DECIMAL(38,6) AS QUANTITY, sum(ITEMS)::DECIMAL(38,6) AS ITEMS,
           sum(TOTAL_QUANTITY)::DECIMAL(38,6) AS TOTAL_QUANTITY, sum(NIC)::DECIMAL(38,6) AS NIC,
           sum(ACTUAL_COST)::DECIMAL(38,6) AS ACTUAL_COST
    FROM pca_tr WHERE VMP_AMP IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6, 7
),
boards AS (
    SELECT ORGANISATION_CODE, HIGH_LEVEL_HEALTH_GEOGRAPHY AS board FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ORGANISATION_CODE
            ORDER BY CASE source_file WHEN 'trust_register_main.csv' THEN 0
                                      WHEN 'trust_register_extra.csv' THEN 1 ELSE 2 END,
                     source_file, row_pos) AS rn
        FROM trust_codes)
    WHERE rn = 1
),
geo AS (
    SELECT ICB_CODE, max(ICB_NAME) AS ICB_NAME, max(REGION_NAME) AS REGION_NAME, max(REGION_CODE) AS REGION_CODE
    FROM epd_h GROUP BY ICB_CODE
),
scmd_h AS (
    SELECT s.YEAR_MONTH, g.REGION_NAME, g.REGION_CODE, g.ICB_NAME, b.board AS ICB_CODE,
           regexp_replace(s.VMP_Code, '^\s+|\s+$', '', 'g') AS VMP_AMP, 'VMP' AS VMP_AMP_TYPE,
           sum(s.QUANTITY)::DECIMAL(38,6) AS QUANTITY, sum(s.ITEMS)::DECIMAL(38,6) AS ITEMS,
           sum(s.TOTAL_QUANTITY)::DECIMAL(38,6) AS TOTAL_QUANTITY, sum(s.NIC)::DECIMAL(38,6) AS NIC,
           sum(s.ACTUAL_COST)::DECIMAL(38,6) AS ACTUAL_COST
    FROM scmd_int s
    JOIN boards b ON b.ORGANISATION_CODE = s.ODSCode
    LEFT JOIN geo g ON g.ICB_CODE = b.board
    GROUP BY 1, 2, 3, 4, 5, 6, 7
),
harmonised AS (
    SELECT 'EPD' AS dataset, * FROM epd_h
    UNION ALL SELECT 'PCA' AS dataset, * FROM pca_h
    UNION ALL SELECT 'SCMD' AS dataset, * FROM scmd_h
),
codes AS (
    SELECT DISTINCT c AS VMP_AMP, VMP_AMP_TYPE FROM (
        SELECT CASE WHEN x IN ('nan', 'None', '') THEN NULL ELSE x END AS c, VMP_AMP_TYPE FROM (
            SELECT regexp_replace(regexp_replace(VMP_AMP, '^\s+|\s+$', '', 'g'), '\.0$', '') AS x, VMP_AMP_TYPE
            FROM harmonised))
    WHERE c IS NOT NULL
),
pres AS (
    SELECT code AS VMP_AMP, bnf AS BNFCode FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY date_key DESC, release_file, row_pos) AS rn
        FROM rel WHERE code IS NOT NULL AND bnf IS NOT NULL)
    WHERE rn = 1
),
det_file AS (
    SELECT source_file FROM (
        SELECT DISTINCT source_file,
               regexp_extract(source_file, '([0-9]{4}(0[1-9]|1[0-2]))', 1) AS p FROM bnf_details)
    ORDER BY p DESC, source_file DESC LIMIT 1
),
det AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY padded ORDER BY row_pos) AS rn FROM (
            SELECT d.*, CASE WHEN length(BNF_PRESENTATION_CODE) >= 15 THEN BNF_PRESENTATION_CODE
                             ELSE lpad(BNF_PRESENTATION_CODE, 15, '0') END AS padded
            FROM bnf_details d WHERE source_file IN (SELECT source_file FROM det_file)))
    WHERE rn = 1
),
placed AS (
    SELECT c.VMP_AMP, c.VMP_AMP_TYPE, p.BNFCode,
           d.BNF_CHAPTER, d.BNF_CHAPTER_CODE, d.BNF_SECTION, d.BNF_SECTION_CODE,
           d.BNF_PARAGRAPH, d.BNF_PARAGRAPH_CODE, d.BNF_SUBPARAGRAPH, d.BNF_SUBPARAGRAPH_CODE,
           d.BNF_CHEMICAL_SUBSTANCE, d.BNF_CHEMICAL_SUBSTANCE_CODE, d.BNF_PRESENTATION,
           d.padded AS BNF_PRESENTATION_CODE,
           (p.BNFCode IS NOT NULL AND d.padded IS NOT NULL) AS ok
    FROM codes c
    LEFT JOIN pres p ON p.VMP_AMP = c.VMP_AMP
    LEFT JOIN det d ON d.padded = CASE WHEN length(p.BNFCode) >= 15 THEN p.BNFCode ELSE lpad(p.BNFCode, 15, '0') END
),
dim AS (SELECT * EXCLUDE (ok) FROM placed WHERE ok),
missing AS (SELECT VMP_AMP, VMP_AMP_TYPE FROM placed WHERE NOT ok),
succ AS (
    SELECT old_code, new_code FROM (
        SELECT regexp_replace(VMPPrev, '^\s+|\s+$', '', 'g') AS old_code,
               regexp_replace(VMPNew, '^\s+|\s+$', '', 'g') AS new_code,
               row_number() OVER (PARTITION BY regexp_replace(VMPPrev, '^\s+|\s+$', '', 'g') ORDER BY row_pos DESC) AS rn
        FROM code_successors
        WHERE VMPNew IS NOT NULL AND regexp_replace(VMPNew, '^\s+|\s+$', '', 'g') <> '')
    WHERE rn = 1
),
conc AS (
    SELECT DISTINCT regexp_replace(YearMonth, '^\s+|\s+$', '', 'g') AS c_month,
                    regexp_replace(VMP, '^\s+|\s+$', '', 'g') AS c_code
    FROM price_concessions
),
unclassified AS (SELECT DISTINCT VMP_AMP FROM dim WHERE BNF_CHAPTER IS NULL),
missing_codes AS (SELECT DISTINCT VMP_AMP FROM missing),
step1 AS (
    SELECT h.*, (h.dataset = 'SCMD' AND m.VMP_AMP IS NOT NULL) AS excluded
    FROM harmonised h LEFT JOIN missing_codes m ON m.VMP_AMP = h.VMP_AMP
),
step2 AS (
    SELECT f.dataset, f.YEAR_MONTH, f.REGION_NAME, f.REGION_CODE, f.ICB_NAME, f.ICB_CODE,
           CASE WHEN length(f.code) < 11 AND s.new_code IS NOT NULL THEN s.new_code ELSE f.code END AS VMP_AMP,
           f.VMP_AMP_TYPE, f.QUANTITY, f.ITEMS, f.TOTAL_QUANTITY, f.NIC, f.ACTUAL_COST, f.excluded,
           coalesce(length(f.code) < 11, false) AS candidate,
           coalesce(length(f.code) < 11 AND s.new_code IS NOT NULL, false) AS remapped
    FROM (SELECT *, regexp_replace(VMP_AMP, '^\s+|\s+$', '', 'g') AS code FROM step1) f
    LEFT JOIN succ s ON s.old_code = f.code
),
step4 AS (
    SELECT f.*, coalesce(upper(regexp_replace(f.VMP_AMP_TYPE, '^\s+|\s+$', '', 'g')) = 'VMP', false) AS is_vmp,
           CASE WHEN c.c_month IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS GenericShortage,
           (u.VMP_AMP IS NOT NULL) AS purged
    FROM step2 f
    LEFT JOIN conc c ON c.c_month = regexp_replace(f.YEAR_MONTH, '^\s+|\s+$', '', 'g') AND c.c_code = f.VMP_AMP
    LEFT JOIN unclassified u ON u.VMP_AMP = f.VMP_AMP
),
curated AS (
    SELECT dataset, YEAR_MONTH, REGION_NAME, REGION_CODE, ICB_NAME, ICB_CODE, VMP_AMP, VMP_AMP_TYPE,
           QUANTITY, ITEMS, TOTAL_QUANTITY, NIC, ACTUAL_COST, GenericShortage
    FROM step4 WHERE NOT excluded AND is_vmp AND NOT purged
),
cur_dim AS (SELECT * FROM dim WHERE VMP_AMP NOT IN (SELECT VMP_AMP FROM unclassified)),
hier AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY VMP_AMP ORDER BY VMP_AMP_TYPE <> 'VMP', VMP_AMP_TYPE) AS rn
        FROM cur_dim)
    WHERE rn = 1
),
epd_months AS (
    SELECT DISTINCT YEAR_MONTH FROM curated WHERE dataset = 'EPD' AND YEAR_MONTH IS NOT NULL
),
last3 AS (SELECT YEAR_MONTH FROM epd_months ORDER BY YEAR_MONTH DESC LIMIT 3),
last1 AS (SELECT YEAR_MONTH FROM epd_months ORDER BY YEAR_MONTH DESC LIMIT 1),
series AS (
    SELECT dataset, VMP_AMP, month, value FROM (
        SELECT dataset, VMP_AMP,
               CASE WHEN regexp_full_match(regexp_replace(YEAR_MONTH, '^\s+|\s+$', '', 'g'), '[0-9]{4}(0[1-9]|1[0-2])')
                    THEN strptime(regexp_replace(YEAR_MONTH, '^\s+|\s+$', '', 'g') || '01', '%Y%m%d')::DATE END AS month,
               sum(CASE WHEN dataset = 'PCA' THEN NIC ELSE ACTUAL_COST END)::DOUBLE AS value
        FROM curated WHERE VMP_AMP IS NOT NULL
        GROUP BY 1, 2, 3)
    WHERE month IS NOT NULL
)
