SELECT
    taxi_type,
    month,
    month_name AS span,
    count_if(NOT (file_year = 2020 AND file_month IN (10, 11, 12)))::INTEGER AS count_before,
    count(*)::INTEGER AS count
FROM reported_trips
GROUP BY taxi_type, month, month_name
