-- Reference result of the text_variants job, for DuckDB over the raw tables as views.
SELECT column_name, raw_value, lower(trim(raw_value, ' ')) AS normalized_value, count(*) AS rows
FROM (
    SELECT 'day_type' AS column_name, day_type AS raw_value FROM workout_sets
    UNION ALL SELECT 'exercise', exercise FROM workout_sets
    UNION ALL SELECT 'side', side FROM workout_sets
) v
WHERE raw_value IS NOT NULL AND lower(trim(raw_value, ' ')) <> raw_value
GROUP BY column_name, raw_value
