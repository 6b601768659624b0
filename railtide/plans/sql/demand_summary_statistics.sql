-- uses: demand
SELECT corridor_name, measure, count(value) AS value_count, count(*) - count(value) AS null_count,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (SELECT corridor_name, COLUMNS('^(passengers|number_of|revenue|seats|price_ratio)')::DOUBLE FROM demand)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (corridor_name))))
GROUP BY ALL
