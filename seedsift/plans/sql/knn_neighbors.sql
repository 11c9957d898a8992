-- Brute force: every test row against every candidate.
WITH points AS (
    SELECT measurement_id, split, class_label, is_training, list(scaled ORDER BY measure) AS point
    FROM (
        SELECT
            *,
            stddev_pop(x) FILTER (is_training) OVER (PARTITION BY measure) AS std,
            x / if(std = 0, 1, std) AS scaled
        FROM (${median_filled_cells})
    )
    WHERE std IS NOT NULL
    GROUP BY ALL
),
nearest AS (
    SELECT
        query.measurement_id,
        list_distance(query.point, candidate.point) AS distance,
        candidate.measurement_id AS neighbor_id,
        candidate.class_label AS neighbor_label,
        row_number() OVER (PARTITION BY query.measurement_id ORDER BY distance, neighbor_id)
            AS place,
        min(distance) OVER (PARTITION BY query.measurement_id) AS shortest,
        if(shortest = 0, (distance = 0)::DOUBLE, 1 / nullif(distance, 0)) AS weight
    FROM points AS query
    JOIN points AS candidate ON query.split = 'test' AND candidate.is_training
    QUALIFY place <= 7
)
SELECT
    measurement_id,
    place::INT AS neighbor_rank,
    neighbor_id,
    neighbor_label,
    distance,
    weight / sum(weight) OVER (PARTITION BY measurement_id) AS vote_share
FROM nearest
