-- DuckDB: every vehicle's features under the base fleet's preprocessor.
WITH numbers AS (
    SELECT vehicle_id, cohort = 'base' AS is_base, feature, if(isfinite(v), v, NULL) AS v
    FROM vehicles UNPIVOT INCLUDE NULLS (v FOR feature IN (displacement, horsepower, weight, acceleration, model_year))
),
filled AS (
    SELECT vehicle_id, is_base, feature, coalesce(v, middle) AS v
    FROM numbers JOIN (SELECT feature, median(v) AS middle FROM numbers WHERE is_base GROUP BY ALL) USING (feature)
    WHERE middle IS NOT NULL
),
scaling AS (
    SELECT feature, avg(v) AS centre, if(min(v) < max(v), stddev_pop(v), 1) AS spread
    FROM filled
    WHERE is_base
    GROUP BY feature
),
codes AS (
    SELECT vehicle_id, cohort, feature, level
    FROM vehicles UNPIVOT INCLUDE NULLS (level FOR feature IN (cylinders, origin))
),
seen AS (SELECT DISTINCT feature, level FROM codes WHERE cohort = 'base' AND level IS NOT NULL)
SELECT vehicle_id, 'numeric__' || feature AS feature, (v - centre) / spread AS feature_value
FROM filled JOIN scaling USING (feature)
UNION ALL
SELECT vehicle_id, 'categorical__' || feature || '_' || seen.level, if(codes.level = seen.level, 1, 0)
FROM codes JOIN seen USING (feature)
UNION ALL
SELECT vehicle_id, 'missing__horsepower_missing', if(isfinite(horsepower), 0, 1) FROM vehicles
