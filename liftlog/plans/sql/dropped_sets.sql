-- Reference result of the dropped_sets job, for DuckDB over the raw tables as views.
SELECT *,
       list_filter([CASE WHEN date IS NULL THEN 'date' END,
                    CASE WHEN exercise IS NULL THEN 'exercise' END,
                    CASE WHEN set_number IS NULL THEN 'set_number' END], lambda x: x IS NOT NULL) AS reasons
FROM workout_sets
WHERE date IS NULL OR exercise IS NULL OR set_number IS NULL
