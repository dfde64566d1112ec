, names AS (
    SELECT trim(VMP_SNOMED_CODE, E' \t\n\x0b\x0c\r') AS VMP_AMP, VMP_PRODUCT_NAME AS name, count(*) AS n,
           sum(coalesce(TRY_CAST(trim(INDICATIVE_COST, E' \t\n\x0b\x0c\r') AS DECIMAL(38,6)), 0)) AS cost
    FROM hospital_rows GROUP BY 1, 2
),
products AS (
    SELECT VMP_AMP, sum(cost)::DECIMAL(38,6) AS cost,
           first(name ORDER BY n DESC, name) FILTER (WHERE trim(name, E' \t\n\x0b\x0c\r') <> '') AS product_name
    FROM names WHERE VMP_AMP IN (SELECT VMP_AMP FROM missing WHERE VMP_AMP_TYPE = 'VMP') GROUP BY 1
),
substances AS (
    SELECT BNF_CHEMICAL_SUBSTANCE_CODE AS code,
           first(BNF_CHEMICAL_SUBSTANCE ORDER BY row_pos) FILTER (WHERE trim(BNF_CHEMICAL_SUBSTANCE) <> '') AS substance,
           first(BNF_CHAPTER ORDER BY row_pos) FILTER (WHERE trim(BNF_CHAPTER) <> '') AS chapter
    FROM bnf_details WHERE source_file IN (SELECT source_file FROM det_file) AND trim(BNF_CHEMICAL_SUBSTANCE_CODE) <> '' GROUP BY 1
),
plain AS (SELECT *, lower(regexp_replace(trim(substance, E' \t\n\x0b\x0c\r'), '\s+', ' ', 'g')) AS name FROM substances),
found AS (
    SELECT p.VMP_AMP, s.*, row_number() OVER (PARTITION BY p.VMP_AMP ORDER BY length(s.name) DESC, s.code) AS place
    FROM products p JOIN plain s
      ON regexp_matches(lower(regexp_replace(p.product_name, '\s+', ' ', 'g')), '(^|[^\p{L}\p{N}])' || regexp_escape(s.name) || '($|[^\p{L}\p{N}])')
)
SELECT p.VMP_AMP, p.product_name, f.code AS BNF_CHEMICAL_SUBSTANCE_CODE, f.substance AS BNF_CHEMICAL_SUBSTANCE, f.chapter AS BNF_CHAPTER, p.cost
FROM products p LEFT JOIN found f ON f.VMP_AMP = p.VMP_AMP AND f.place = 1
