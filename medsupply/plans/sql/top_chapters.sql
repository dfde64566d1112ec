, g AS (
    SELECT c.dataset, h.BNF_CHAPTER,
           sum(CASE c.dataset WHEN 'EPD' THEN c.QUANTITY WHEN 'SCMD' THEN c.TOTAL_QUANTITY ELSE c.ITEMS END)::DECIMAL(38,6) AS value
    FROM curated c JOIN hier h ON h.VMP_AMP = c.VMP_AMP
    WHERE c.YEAR_MONTH IN (SELECT YEAR_MONTH FROM last3) AND h.BNF_CHAPTER IS NOT NULL
    GROUP BY 1, 2
)
SELECT dataset, rank, BNF_CHAPTER, value FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY value DESC, BNF_CHAPTER)::INTEGER AS rank FROM g)
WHERE rank <= 10
