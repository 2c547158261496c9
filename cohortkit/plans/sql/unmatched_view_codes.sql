SELECT view, count(*) AS n_rows FROM case_records c
WHERE NOT EXISTS (SELECT 1 FROM view_lookup v WHERE v.view = c.view)
GROUP BY view
