-- uses: row_outcomes
WITH typed AS (
    SELECT drop_date, unnest(cast_to_type(to_json(cell), (
               SELECT t FROM (SELECT * EXCLUDE (train_departure_date_short) FROM train_list) t LIMIT 1))),
           train_hour
    FROM row_outcomes WHERE report = 'Train List' AND outcome = 'loaded'
), cleaned AS (
    SELECT * REPLACE (
        date_trunc('minute', departure_date) AS departure_date,
        date_trunc('minute', validating_time) AS validating_time,
        nullif(nullif(replace(
            if(starts_with(telephone, prefix), telephone[length(prefix) + 1:], telephone),
            '-', '')[:14], ''), ' ') AS telephone)
    FROM typed
)
SELECT *, departure_date::DATE AS departure_date_short,
       train_number || ' - ' || od AS train_od_short, train_number[:2] AS stretch,
       strftime(departure_date, '%a') AS week_day, week(departure_date)::INT AS week_num,
       departure_date_short || ' - ' || train_od_short AS train_key,
       departure_date_short - (train_hour::TIME > departure_date::TIME)::INT + train_hour::TIME
           AS train_departure_date_time,
       train_departure_date_time::DATE AS train_departure_date_short,
       train_departure_date_short - (train_hour <= '05:00')::INT AS service_train_departure_date_short
FROM cleaned
