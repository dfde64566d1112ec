-- standalone
SELECT feed, coalesce(min(p), '000000') AS period_lo, coalesce(max(p), '000000') AS period_hi FROM (
    SELECT feed, nullif(regexp_extract(file_name, '([0-9]{4}(0[1-9]|1[0-2]))', 1), '') AS p FROM feed_files)
GROUP BY feed
