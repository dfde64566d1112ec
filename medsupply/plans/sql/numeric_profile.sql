, long AS (
    SELECT dataset, measure, v::DOUBLE AS v
    FROM (SELECT dataset, unnest([{'measure': 'QUANTITY', 'v': QUANTITY}, {'measure': 'ITEMS', 'v': ITEMS},
                                   {'measure': 'TOTAL_QUANTITY', 'v': TOTAL_QUANTITY}, {'measure': 'NIC', 'v': NIC},
                                   {'measure': 'ACTUAL_COST', 'v': ACTUAL_COST}], recursive := true) FROM curated)
    WHERE v IS NOT NULL
),
s AS (
    SELECT dataset, measure, count(*) AS n, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3, max(v) AS max
    FROM long GROUP BY 1, 2
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM s)
, o AS (
    SELECT f.dataset, f.measure, count(*) FILTER (WHERE l.v < f.lower_fence OR l.v > f.upper_fence) AS outliers
    FROM f JOIN long l ON l.dataset = f.dataset AND l.measure = f.measure
    GROUP BY 1, 2
)
SELECT f.dataset, f.measure, f.min, f.q1, f.median, f.q3, f.max, f.iqr, f.lower_fence, f.upper_fence,
       o.outliers::BIGINT AS outliers, round_even(100.0 * o.outliers / f.n, 3) AS outlier_pct
FROM f JOIN o ON o.dataset = f.dataset AND o.measure = f.measure
