-- uses: row_outcomes
WITH days AS (
    SELECT drop_date, report, day, count(*) AS row_count,
           lag(day) OVER (PARTITION BY drop_date, report ORDER BY day) IS DISTINCT FROM day - 1 AS starts
    FROM row_outcomes WHERE outcome = 'loaded' GROUP BY 1, 2, 3
)
SELECT drop_date, report, date_from, max(day) AS date_to, count(*)::INT AS day_count,
       sum(row_count)::BIGINT AS row_count, count(*) OVER (PARTITION BY drop_date, report) > 1 AS has_gaps
FROM (SELECT *, max(if(starts, day, NULL)) OVER (PARTITION BY drop_date, report ORDER BY day) AS date_from
      FROM days)
GROUP BY 1, 2, 3
