WITH {{cleaned_case_rows}},
{{enriched_case_rows}},
vals AS (
  SELECT age AS x FROM enriched WHERE age IS NOT NULL AND NOT isnan(age)
),
bounds AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM vals HAVING count(*) > 0
),
edges AS (
  SELECT lo, (hi - lo) / 30.0 AS w FROM bounds
),
binned AS (
  SELECT v.rowid_ AS r, count(e.i) AS bin
  FROM (SELECT row_number() OVER () AS rowid_, x FROM vals) v
  CROSS JOIN edges b
  LEFT JOIN range(1, 30) e(i) ON b.lo + CAST(e.i AS DOUBLE) * b.w <= v.x
  GROUP BY v.rowid_
),
counts AS (
  SELECT CAST(bin AS INTEGER) AS bin, count(*) AS n FROM binned GROUP BY bin
)
SELECT CAST(s.i AS INTEGER) AS bin,
  b.lo + CAST(s.i AS DOUBLE) * b.w AS lower,
  b.lo + CAST(s.i + 1 AS DOUBLE) * b.w AS upper,
  coalesce(c.n, 0) AS count
FROM range(0, 30) s(i) CROSS JOIN edges b
LEFT JOIN counts c ON c.bin = s.i
ORDER BY bin
