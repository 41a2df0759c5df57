WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY first_dt, source) AS cohort_size
  FROM (
    SELECT mid_id, dt AS first_dt, source FROM starts
    WHERE mid_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mid_id ORDER BY dt, source NULLS LAST) = 1
  )
)
SELECT first_dt, source, (day - first_dt)::INTEGER AS day_offset, cohort_size,
  count(*) AS retained, retained / cohort_size AS retention
FROM members JOIN device_days USING (mid_id)
GROUP BY first_dt, source, day_offset, cohort_size
