-- uses: observed
WITH scores AS (
    SELECT a.corridor_name, 'lag' || back AS model, count(*) AS scored_days,
           avg(abs(a.passengers - b.passengers)) AS MAE, avg((a.passengers - b.passengers) ** 2) AS MSE,
           sqrt(MSE) AS RMSE, 1 - MSE / nullif(var_pop(a.passengers), 0) AS R2
    FROM (SELECT *, unnest([7, 354, 364]) AS back FROM observed WHERE horizon > 0) a
    JOIN observed b ON a.corridor_name = b.corridor_name AND b.place = a.place - back
    GROUP BY 1, 2
)
SELECT corridor_name, model, metric, scored_days, value
FROM scores UNPIVOT INCLUDE NULLS (value FOR metric IN (MAE, MSE, RMSE, R2))
