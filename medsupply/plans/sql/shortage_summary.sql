SELECT dataset,
       count(*) FILTER (WHERE GenericShortage = 1)::BIGINT AS flagged_rows,
       100.0 * count(*) FILTER (WHERE GenericShortage = 1) / count(*) AS flagged_pct,
       count(DISTINCT VMP_AMP) FILTER (WHERE GenericShortage = 1)::BIGINT AS flagged_products,
       coalesce(sum(NIC) FILTER (WHERE GenericShortage = 1), 0)::DECIMAL(38,6) AS flagged_nic
FROM curated GROUP BY dataset
