, p AS (
    SELECT VMP_AMP, sum(GenericShortage)::BIGINT AS shortage_rows,
           round_even(avg(GenericShortage), 2) AS shortage_share,
           round_even(sum(NIC), 2)::DECIMAL(38,2) AS total_nic
    FROM curated WHERE dataset = 'PCA' AND VMP_AMP IS NOT NULL
    GROUP BY VMP_AMP HAVING sum(GenericShortage) > 0
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY shortage_rows DESC, VMP_AMP)::INTEGER AS rank, VMP_AMP, shortage_rows, shortage_share, total_nic
    FROM p)
WHERE rank <= 20
