-- Fill, clip and standardise the relation "cells" with figures from its train rows.
WITH medians AS (
    SELECT measure, median(value) FILTER (split = 'train') AS fill_value FROM cells GROUP BY measure
),
filled AS (SELECT *, coalesce(value, fill_value) AS filled FROM cells JOIN medians USING (measure)),
bounds AS (
    SELECT
        measure,
        quantile_cont(filled, 0.005) FILTER (split = 'train') AS lower_bound,
        quantile_cont(filled, 0.995) FILTER (split = 'train') AS upper_bound
    FROM filled
    GROUP BY measure
),
clipped AS (
    SELECT *, least(greatest(filled, lower_bound), upper_bound) AS clipped
    FROM filled
    JOIN bounds USING (measure)
),
scaling AS (
    SELECT
        measure,
        avg(clipped) AS mean,
        if(min(clipped) = max(clipped), 1, stddev_pop(clipped)) AS scale
    FROM clipped
    WHERE split = 'train'
    GROUP BY measure
)
SELECT *, (clipped - mean) / scale AS scaled FROM clipped LEFT JOIN scaling USING (measure)
