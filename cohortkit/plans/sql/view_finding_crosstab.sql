WITH {{cleaned_case_rows}},
kept_pairs AS (
  SELECT c.view, c.finding_grouped FROM cleaned c LEFT JOIN view_lookup v ON c.view = v.view
  WHERE c.view IS NOT NULL AND c.finding_grouped IS NOT NULL
),
views AS (SELECT DISTINCT view FROM kept_pairs),
groups AS (SELECT DISTINCT finding_grouped FROM kept_pairs),
counts AS (SELECT view, finding_grouped, count(*) AS n FROM kept_pairs GROUP BY view, finding_grouped)
SELECT a.view, b.finding_grouped, coalesce(c.n, 0) AS count
FROM views a CROSS JOIN groups b
LEFT JOIN counts c ON c.view = a.view AND c.finding_grouped = b.finding_grouped
