WITH {{cleaned_case_rows}},
{{enriched_case_rows}},
vals AS (
  SELECT age_category, age AS x FROM enriched
  WHERE age IS NOT NULL AND NOT isnan(age) AND age_category IS NOT NULL
),
q AS (
  SELECT age_category, count(*) AS n,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM vals GROUP BY age_category
),
f AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT f.age_category, f.n, f.q1, f.median, f.q3,
  least(min(CASE WHEN v.x >= f.lo THEN v.x END), f.q1) AS whisker_low,
  greatest(max(CASE WHEN v.x <= f.hi THEN v.x END), f.q3) AS whisker_high,
  count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi) AS n_outliers
FROM f JOIN vals v ON v.age_category = f.age_category
GROUP BY f.age_category, f.n, f.q1, f.median, f.q3
