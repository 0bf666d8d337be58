-- Reference result of the training_blocks job, for DuckDB over the raw tables as views.
WITH stg AS (
    SELECT athlete_id,
           date AS logged_date,
           lower(trim(day_type, ' ')) AS day_type,
           lower(trim(exercise, ' ')) AS exercise,
           lower(trim(side, ' ')) AS side,
           set_number,
           weight_lbs,
           reps,
           lower(trim(exercise, ' ')) IN ('single arm row', 'preacher curl', 'lateral raise',
                                          'tricep extension', 'calf raise') AS is_unilateral,
           CASE WHEN lower(trim(exercise, ' ')) = 'incline chest press' THEN 1 ELSE 2 END AS expected_sets,
           weight_lbs * reps AS set_volume_lbs
    FROM workout_sets
    WHERE date IS NOT NULL AND exercise IS NOT NULL AND set_number IS NOT NULL
),
d AS (SELECT athlete_id, logged_date, count(*) AS n FROM stg GROUP BY ALL),
b AS (
    SELECT *, sum(CASE WHEN gap IS NULL OR gap > 7 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY athlete_id ORDER BY logged_date) AS block_no
    FROM (SELECT *, logged_date - lag(logged_date) OVER (PARTITION BY athlete_id ORDER BY logged_date) AS gap FROM d) t
)
SELECT athlete_id, CAST(block_no AS INTEGER) AS block_no, min(logged_date) AS block_start, max(logged_date) AS block_end,
       count(*) AS training_days, sum(n) AS sets
FROM b GROUP BY athlete_id, block_no
