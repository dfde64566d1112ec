SELECT DISTINCT dataset, []::VARCHAR[] AS missing_columns, 7 AS string_columns, 6 AS numeric_columns, 0 AS other_columns FROM curated
