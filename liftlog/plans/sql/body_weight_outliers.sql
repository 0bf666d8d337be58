-- Reference result of the body_weight_outliers job, for DuckDB over the raw tables as views.
WITH stgw AS (
    SELECT athlete_id, date AS logged_date, weight_lbs
    FROM weigh_ins
    WHERE date IS NOT NULL AND weight_lbs IS NOT NULL
),
med AS (SELECT athlete_id, median(weight_lbs) AS m FROM stgw GROUP BY athlete_id)
SELECT s.athlete_id, s.logged_date, s.weight_lbs, CAST(med.m AS DOUBLE) AS median_lbs,
       s.weight_lbs::DOUBLE / med.m::DOUBLE AS ratio
FROM stgw s JOIN med ON s.athlete_id = med.athlete_id
WHERE abs(s.weight_lbs - med.m) > 0.25 * med.m
