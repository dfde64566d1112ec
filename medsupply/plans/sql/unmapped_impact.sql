, f AS (
    SELECT h.dataset, regexp_replace(h.VMP_AMP, '^\s+|\s+$', '', 'g') AS code, h.VMP_AMP_TYPE FROM harmonised h
)
SELECT d.dataset,
       count(DISTINCT CASE WHEN m.VMP_AMP IS NOT NULL THEN (m.VMP_AMP, m.VMP_AMP_TYPE) END)::BIGINT AS missing_codes,
       count(m.VMP_AMP)::BIGINT AS fact_rows,
       count(f.dataset)::BIGINT AS total_rows
FROM (VALUES ('EPD'), ('PCA'), ('SCMD')) d(dataset)
LEFT JOIN f ON f.dataset = d.dataset
LEFT JOIN missing m ON m.VMP_AMP = f.code AND m.VMP_AMP_TYPE = f.VMP_AMP_TYPE
GROUP BY d.dataset
