, top10 AS (
    SELECT h.BNF_PRESENTATION
    FROM curated c JOIN hier h ON h.VMP_AMP = c.VMP_AMP
    WHERE c.dataset = 'EPD' AND c.GenericShortage = 1 AND h.BNF_PRESENTATION IS NOT NULL
    GROUP BY h.BNF_PRESENTATION ORDER BY count(*) DESC, h.BNF_PRESENTATION LIMIT 10
),
months AS (SELECT YEAR_MONTH FROM epd_months ORDER BY YEAR_MONTH DESC LIMIT 29),
g AS (
    SELECT h.BNF_PRESENTATION, c.YEAR_MONTH, sum(c.ACTUAL_COST) AS cost, max(c.GenericShortage) AS shortage
    FROM curated c JOIN hier h ON h.VMP_AMP = c.VMP_AMP
    WHERE c.dataset = 'EPD'
    GROUP BY 1, 2
)
SELECT t.BNF_PRESENTATION, m.YEAR_MONTH, coalesce(g.cost, 0)::DECIMAL(38,6) AS cost, coalesce(g.shortage, 0)::INTEGER AS shortage
FROM top10 t CROSS JOIN months m
LEFT JOIN g ON g.BNF_PRESENTATION = t.BNF_PRESENTATION AND g.YEAR_MONTH = m.YEAR_MONTH
