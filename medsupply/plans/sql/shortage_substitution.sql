, monthly AS (
  SELECT VMP_AMP, YEAR_MONTH, sum(ITEMS) AS items, max(GenericShortage) AS short
  FROM curated WHERE dataset = 'PCA' AND VMP_AMP IS NOT NULL GROUP BY 1, 2
),
months AS (SELECT DISTINCT YEAR_MONTH FROM monthly),
product AS (
  SELECT DISTINCT m.VMP_AMP, d.BNF_CHEMICAL_SUBSTANCE_CODE AS substance_code
  FROM monthly m JOIN dim d ON d.VMP_AMP = m.VMP_AMP AND d.VMP_AMP_TYPE = 'VMP'
  WHERE d.BNF_CHEMICAL_SUBSTANCE_CODE IS NOT NULL
),
filled AS (
  SELECT a.VMP_AMP, b.VMP_AMP AS substitute, a.substance_code, coalesce(s.short, 0) AS short, coalesce(i.items, 0)::DOUBLE AS items
  FROM product a
  JOIN product b ON a.substance_code = b.substance_code AND a.VMP_AMP <> b.VMP_AMP
  CROSS JOIN months t
  LEFT JOIN monthly s ON s.VMP_AMP = a.VMP_AMP AND s.YEAR_MONTH = t.YEAR_MONTH
  LEFT JOIN monthly i ON i.VMP_AMP = b.VMP_AMP AND i.YEAR_MONTH = t.YEAR_MONTH
),
means AS (
  SELECT VMP_AMP, substitute, substance_code, sum(short)::BIGINT AS shortage_months,
         avg(items) FILTER (short = 1) AS items_in_shortage, avg(items) FILTER (short = 0) AS items_otherwise
  FROM filled GROUP BY 1, 2, 3 HAVING sum(short) > 0
)
SELECT *, items_in_shortage / nullif(items_otherwise, 0) - 1 AS uplift FROM means
