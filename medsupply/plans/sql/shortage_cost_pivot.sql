, top5 AS (
    SELECT VMP_AMP FROM curated WHERE dataset = 'PCA' AND VMP_AMP IS NOT NULL
    GROUP BY VMP_AMP HAVING sum(GenericShortage) > 0
    ORDER BY sum(GenericShortage) DESC, VMP_AMP LIMIT 5
)
SELECT VMP_AMP, YEAR_MONTH,
       coalesce(sum(NIC) FILTER (WHERE GenericShortage = 0), 0)::DECIMAL(38,6) AS nic_normal,
       coalesce(sum(NIC) FILTER (WHERE GenericShortage = 1), 0)::DECIMAL(38,6) AS nic_shortage
FROM curated WHERE dataset = 'PCA' AND VMP_AMP IN (SELECT VMP_AMP FROM top5)
GROUP BY VMP_AMP, YEAR_MONTH
