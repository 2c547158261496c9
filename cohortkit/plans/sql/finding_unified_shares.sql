WITH {{cleaned_case_rows}},
{{enriched_case_rows}},
counts AS (SELECT finding_unified, count(*) AS count FROM enriched WHERE finding_unified IS NOT NULL GROUP BY finding_unified)
SELECT finding_unified, count, CAST(round(CAST(CAST(CAST(count AS DOUBLE) / NULLIF(CAST((SELECT sum(count) FROM counts) AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS percent FROM counts
