, c AS (
    SELECT dataset, regexp_replace(VMP_AMP, '^\s+|\s+$', '', 'g') AS code FROM harmonised
)
SELECT code AS VMP_AMP, count(DISTINCT dataset)::INTEGER AS feeds,
       code IN (SELECT regexp_replace(VMPPrev, '^\s+|\s+$', '', 'g') FROM code_successors WHERE VMPPrev IS NOT NULL) AS listed
FROM c WHERE code IS NOT NULL AND length(code) < 11
GROUP BY code ORDER BY code
