-- Rows and COVID-19 rows of the cleaned cases per projection and age group;
-- codes without a description count together.
WITH {{cleaned_case_rows}},
view_lookup_rows (view, view_desc) AS (
  VALUES ('PA', 'Posteroanterior view'), ('AP', 'Anteroposterior view'), ('LATERAL', 'Lateral view')
)
SELECT v.view_desc, m.age_group, count(*) AS n_rows,
  CAST(count(*) FILTER (WHERE m.finding_grouped = 'COVID-19') AS BIGINT) AS covid_count
FROM cleaned m LEFT JOIN view_lookup_rows v ON m.view = v.view
GROUP BY v.view_desc, m.age_group
