SELECT VMP_AMP_TYPE,
       count(*) FILTER (WHERE dataset = 'EPD')::BIGINT AS EPD,
       count(*) FILTER (WHERE dataset = 'PCA')::BIGINT AS PCA,
       count(*) FILTER (WHERE dataset = 'SCMD')::BIGINT AS SCMD
FROM harmonised GROUP BY VMP_AMP_TYPE
