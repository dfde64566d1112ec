-- standalone
WITH sold AS (
    SELECT trim(BNF_CHEMICAL_SUBSTANCE_CODE, E' \t\n\x0b\x0c\r') AS substance_code, YEAR_MONTH,
           upper(trim(SUPPLIER_NAME, E' \t\n\x0b\x0c\r')) AS supplier,
           sum(coalesce(TRY_CAST(trim(ITEMS, E' \t\n\x0b\x0c\r') AS DECIMAL(38,6)), 0)) AS items
    FROM dispensing_rows GROUP BY 1, 2, 3
),
shares AS (
    SELECT *, items::DOUBLE / sum(items) OVER (PARTITION BY substance_code, YEAR_MONTH)::DOUBLE AS share,
           row_number() OVER (PARTITION BY substance_code, YEAR_MONTH ORDER BY items DESC, supplier) AS place
    FROM sold WHERE substance_code <> '' AND supplier <> '' AND items > 0
)
SELECT substance_code, YEAR_MONTH, count(*)::BIGINT AS suppliers, max(supplier) FILTER (WHERE place = 1) AS top_supplier,
       max(share) AS top_share, sum(share * share) AS concentration
FROM shares GROUP BY 1, 2
