SELECT h.BNF_CHAPTER, sum(c.ACTUAL_COST)::DECIMAL(38,6) AS ACTUAL_COST
FROM curated c JOIN hier h ON h.VMP_AMP = c.VMP_AMP
WHERE c.dataset = 'EPD' AND c.YEAR_MONTH IN (SELECT YEAR_MONTH FROM last1) AND h.BNF_CHAPTER IS NOT NULL
GROUP BY h.BNF_CHAPTER
ORDER BY ACTUAL_COST DESC, BNF_CHAPTER
