, agg AS (
    SELECT d.dataset,
           count(s.dataset) AS n0,
           count(*) FILTER (WHERE s.excluded) AS excluded,
           count(*) FILTER (WHERE NOT s.excluded AND s.remapped) AS remapped,
           count(*) FILTER (WHERE NOT s.excluded AND s.candidate) AS candidates,
           count(*) FILTER (WHERE NOT s.excluded AND NOT s.is_vmp) AS not_vmp,
           count(*) FILTER (WHERE NOT s.excluded AND s.is_vmp AND s.GenericShortage = 1) AS flagged,
           count(*) FILTER (WHERE NOT s.excluded AND s.is_vmp AND s.purged) AS purged
    FROM (VALUES ('EPD'), ('PCA'), ('SCMD')) d(dataset) LEFT JOIN step4 s ON s.dataset = d.dataset
    GROUP BY d.dataset
)
SELECT dataset, 'exclude' AS step, n0::BIGINT AS rows_in, (n0 - excluded)::BIGINT AS rows_out, excluded::BIGINT AS affected, NULL::BIGINT AS candidates FROM agg
UNION ALL SELECT dataset, 'remap', n0 - excluded, n0 - excluded, remapped, candidates FROM agg
UNION ALL SELECT dataset, 'keep_vmp', n0 - excluded, n0 - excluded - not_vmp, not_vmp, NULL FROM agg
UNION ALL SELECT dataset, 'flag', n0 - excluded - not_vmp, n0 - excluded - not_vmp, flagged, NULL FROM agg
UNION ALL SELECT dataset, 'purge', n0 - excluded - not_vmp, n0 - excluded - not_vmp - purged, purged, NULL FROM agg
