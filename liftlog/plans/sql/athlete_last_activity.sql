-- Reference result of the athlete_last_activity job, for DuckDB over the raw tables as views.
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
stgw AS (
    SELECT athlete_id, date AS logged_date, weight_lbs
    FROM weigh_ins
    WHERE date IS NOT NULL AND weight_lbs IS NOT NULL
),
s AS (SELECT athlete_id, max(logged_date) AS d FROM stg WHERE logged_date <= DATE '2026-07-01' GROUP BY athlete_id),
w AS (SELECT athlete_id, max(logged_date) AS d FROM stgw WHERE logged_date <= DATE '2026-07-01' GROUP BY athlete_id)
SELECT coalesce(s.athlete_id, w.athlete_id) AS athlete_id, s.d AS last_set_date, w.d AS last_weigh_in_date,
       CAST(DATE '2026-07-01' - s.d AS INTEGER) AS days_since_set, CAST(DATE '2026-07-01' - w.d AS INTEGER) AS days_since_weigh_in
FROM s FULL OUTER JOIN w ON s.athlete_id = w.athlete_id
