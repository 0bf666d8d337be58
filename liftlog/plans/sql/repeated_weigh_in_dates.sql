-- Reference result of the repeated_weigh_in_dates job, for DuckDB over the raw tables as views.
WITH stgw AS (
    SELECT athlete_id, date AS logged_date, weight_lbs
    FROM weigh_ins
    WHERE date IS NOT NULL AND weight_lbs IS NOT NULL
)
SELECT athlete_id, logged_date, count(*) AS weigh_ins, min(weight_lbs) AS min_weight_lbs, max(weight_lbs) AS max_weight_lbs,
       max(weight_lbs) - min(weight_lbs) AS spread_lbs
FROM stgw GROUP BY athlete_id, logged_date HAVING count(*) >= 2
