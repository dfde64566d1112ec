, by_chapter AS (
    SELECT h.BNF_CHAPTER, sum(c.ACTUAL_COST) AS cost
    FROM curated c JOIN hier h ON h.VMP_AMP = c.VMP_AMP
    WHERE c.dataset = 'EPD' AND c.YEAR_MONTH IN (SELECT YEAR_MONTH FROM last1) AND h.BNF_CHAPTER IS NOT NULL
    GROUP BY h.BNF_CHAPTER
),
top_chapter AS (SELECT BNF_CHAPTER FROM by_chapter ORDER BY cost DESC, BNF_CHAPTER LIMIT 1),
groups AS (
    SELECT c.VMP_AMP, h.BNF_PARAGRAPH, h.BNF_SECTION, h.BNF_PRESENTATION, sum(c.ACTUAL_COST)::DECIMAL(38,6) AS ACTUAL_COST
    FROM curated c JOIN hier h ON h.VMP_AMP = c.VMP_AMP
    WHERE c.dataset = 'EPD' AND c.YEAR_MONTH IN (SELECT YEAR_MONTH FROM last1)
      AND h.BNF_CHAPTER IN (SELECT BNF_CHAPTER FROM top_chapter)
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY ACTUAL_COST DESC, VMP_AMP, BNF_PRESENTATION)::INTEGER AS rank,
           VMP_AMP, BNF_PARAGRAPH, BNF_SECTION, BNF_PRESENTATION, ACTUAL_COST FROM groups)
WHERE rank <= 10
