-- standalone
SELECT name,
       upper(regexp_replace(regexp_replace(name, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) AS upper_form,
       regexp_replace(regexp_replace(regexp_replace(lower(name), '[\s/:()\[\]]+', '_', 'g'), '_+', '_', 'g'), '^_+|_+$', '', 'g') AS lower_form,
       regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS compact_form
FROM (SELECT DISTINCT unnest(header) AS name FROM feed_files) WHERE name IS NOT NULL
