-- Reference result of the stg_weight_log job, for DuckDB over the raw tables as views.
WITH stgw AS (
    SELECT athlete_id, date AS logged_date, weight_lbs
    FROM weigh_ins
    WHERE date IS NOT NULL AND weight_lbs IS NOT NULL
)
SELECT * FROM stgw
