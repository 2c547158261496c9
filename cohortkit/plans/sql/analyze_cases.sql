WITH {{cleaned_case_rows}}
SELECT 'covid_metadata_partitioned' AS output, count(*) AS row_count FROM cleaned
UNION ALL SELECT 'query1_top_patients', count(*) FROM cleaned
UNION ALL SELECT 'query2_views_join', count(*) FROM cleaned
UNION ALL SELECT 'query3_covid_stats', CAST(1 AS BIGINT)
UNION ALL SELECT 'covid_only', count(*) FROM cleaned WHERE finding_grouped = 'COVID-19'
UNION ALL SELECT 'metadata_with_udf', count(*) FROM cleaned
UNION ALL SELECT 'kmeans_clusters', count(*) FROM cleaned
UNION ALL SELECT 'metadata', count(*) FROM cleaned
