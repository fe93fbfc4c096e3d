-- The three registered views and their column counts.
SELECT * FROM (VALUES ('monthly_long', 4), ('monthly_wide', 20), ('monthly_features', 28)) AS v(view_name, n_columns)
