SELECT * FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, h.BNF_PRESENTATION)::INTEGER AS rank,
           h.BNF_PRESENTATION, count(*)::BIGINT AS flagged_rows
    FROM curated c JOIN hier h ON h.VMP_AMP = c.VMP_AMP
    WHERE c.dataset = 'EPD' AND c.GenericShortage = 1 AND h.BNF_PRESENTATION IS NOT NULL
    GROUP BY h.BNF_PRESENTATION)
WHERE rank <= 10
