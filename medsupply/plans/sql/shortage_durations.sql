, listed AS (
    SELECT DISTINCT c_code AS VMP_AMP, strptime(c_month || '01', '%Y%m%d')::DATE AS month
    FROM conc WHERE c_code <> '' AND regexp_full_match(c_month, '[0-9]{4}(0[1-9]|1[0-2])')
),
starts AS (
    SELECT *, sum(begins) OVER (PARTITION BY VMP_AMP ORDER BY month) AS run FROM (
        SELECT *, CASE WHEN lag(month) OVER (PARTITION BY VMP_AMP ORDER BY month) = month - INTERVAL 1 MONTH THEN 0 ELSE 1 END AS begins
        FROM listed)
),
episodes AS (
    SELECT VMP_AMP, count(*) AS months, max(month) = (SELECT max(month) FROM listed) AS is_open FROM starts GROUP BY VMP_AMP, run
),
placed_episodes AS (
    SELECT d.BNF_CHAPTER, e.months, e.is_open
    FROM episodes e LEFT JOIN (SELECT * FROM dim WHERE VMP_AMP_TYPE = 'VMP') d ON d.VMP_AMP = e.VMP_AMP
),
longest AS (
    SELECT BNF_CHAPTER, unnest(generate_series(1, max(months))) AS duration FROM placed_episodes GROUP BY 1
),
risk AS (
    SELECT l.BNF_CHAPTER, l.duration, count(*) AS at_risk, count(*) FILTER (WHERE e.months = l.duration AND NOT e.is_open) AS ended
    FROM longest l JOIN placed_episodes e ON e.BNF_CHAPTER IS NOT DISTINCT FROM l.BNF_CHAPTER AND e.months >= l.duration
    GROUP BY 1, 2
)
SELECT BNF_CHAPTER, duration::INTEGER AS duration, at_risk::BIGINT AS at_risk, ended::BIGINT AS ended,
       product(1 - ended::DOUBLE / at_risk) OVER (PARTITION BY BNF_CHAPTER ORDER BY duration) AS still_short
FROM risk
