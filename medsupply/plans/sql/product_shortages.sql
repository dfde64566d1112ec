SELECT dataset, VMP_AMP, sum(GenericShortage)::BIGINT AS shortage_rows,
       round_even(avg(GenericShortage), 2) AS shortage_share,
       round_even(sum(NIC), 2)::DECIMAL(38,2) AS total_nic
FROM curated WHERE VMP_AMP IS NOT NULL
GROUP BY dataset, VMP_AMP
HAVING sum(GenericShortage) > 0
