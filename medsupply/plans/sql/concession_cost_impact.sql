, dispensed AS (
  SELECT VMP_AMP, trim(YEAR_MONTH, E' \t\n\x0b\x0c\r') AS YEAR_MONTH, sum(NIC) AS nic,
         sum(TOTAL_QUANTITY) AS quantity, max(GenericShortage) AS short
  FROM curated WHERE dataset = 'PCA' AND VMP_AMP IS NOT NULL GROUP BY 1, 2
),
usual AS (
  SELECT VMP_AMP, CASE WHEN sum(quantity) > 0 THEN sum(nic)::DOUBLE / sum(quantity)::DOUBLE END AS cost
  FROM dispensed WHERE short = 0 GROUP BY 1
),
prices AS (
  SELECT trim(VMP) AS code, trim(YearMonth) AS month, arg_max(try_cast(trim(Price_Concession) AS DOUBLE), row_pos) AS price
  FROM price_concessions WHERE try_cast(trim(Price_Concession) AS DOUBLE) > 0 AND isfinite(try_cast(trim(Price_Concession) AS DOUBLE))
  GROUP BY 1, 2
),
packs AS (
  SELECT trim(VMP) AS code, arg_max(try_cast(trim(Pack_Quantity) AS DOUBLE), row_pos) AS size
  FROM pack_sizes WHERE try_cast(trim(Pack_Quantity) AS DOUBLE) > 0 AND isfinite(try_cast(trim(Pack_Quantity) AS DOUBLE))
  GROUP BY 1
)
SELECT d.VMP_AMP, d.YEAR_MONTH, p.price AS concession_price, k.size AS pack_quantity,
       p.price / k.size AS concession_unit_cost, u.cost AS usual_unit_cost, d.quantity::DECIMAL(38,6) AS quantity,
       (p.price / k.size - u.cost) * d.quantity::DOUBLE AS extra_cost
FROM dispensed d
LEFT JOIN prices p ON p.code = d.VMP_AMP AND p.month = d.YEAR_MONTH
LEFT JOIN packs k ON k.code = d.VMP_AMP
LEFT JOIN usual u ON u.VMP_AMP = d.VMP_AMP
WHERE d.short = 1
