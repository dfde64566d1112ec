, q AS (
    SELECT 'EPD' AS dataset, YEAR_MONTH, BNF_CODE AS k, NIC, ACTUAL_COST FROM epd_tr WHERE VMP_AMP IS NULL
    UNION ALL SELECT 'PCA', YEAR_MONTH, BNF_CODE, NIC, ACTUAL_COST FROM pca_tr WHERE VMP_AMP IS NULL
    UNION ALL SELECT 'SCMD', YEAR_MONTH, ODSCode, NIC, ACTUAL_COST FROM scmd_int
        WHERE ODSCode NOT IN (SELECT ORGANISATION_CODE FROM boards)
)
SELECT dataset, YEAR_MONTH, count(*)::BIGINT AS rows, count(DISTINCT k)::BIGINT AS unplaced_keys,
       sum(NIC)::DECIMAL(38,6) AS NIC, sum(ACTUAL_COST)::DECIMAL(38,6) AS ACTUAL_COST
FROM q GROUP BY dataset, YEAR_MONTH
