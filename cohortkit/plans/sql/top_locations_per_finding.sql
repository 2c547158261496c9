WITH {{cleaned_case_rows}},
{{enriched_case_rows}},
counts AS (
  SELECT finding_unified, location, count(*) AS n_rows FROM enriched
  WHERE location IS NOT NULL AND finding_unified IS NOT NULL GROUP BY finding_unified, location
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY finding_unified ORDER BY n_rows DESC, location) AS INTEGER) AS rank
  FROM counts
)
SELECT finding_unified, rank, location, n_rows FROM ranked WHERE rank <= 3
