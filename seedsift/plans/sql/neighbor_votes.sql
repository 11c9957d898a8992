-- Brute force: the class that each row's k nearest train rows vote for, for odd k up to 15.
WITH points AS (
    SELECT row_id, split, class_label, list(scaled ORDER BY measure) AS point
    FROM (${prepared_cells})
    WHERE scaled IS NOT NULL
    GROUP BY ALL
),
nearest AS (
    SELECT
        query.* EXCLUDE (point),
        min(
            {
                distance: list_distance(query.point, candidate.point),
                id: candidate.row_id,
                label: candidate.class_label
            },
            15
        ) AS neighbors
    FROM points AS query
    JOIN points AS candidate ON candidate.split = 'train'
    GROUP BY ALL
),
ballots AS (
    SELECT *, neighbors[1].distance = 0 AS matched, unnest(neighbors[:k], recursive := true)
    FROM (SELECT *, unnest(range(1, 16, 2))::INT AS k FROM nearest)
)
SELECT row_id, split, class_label, label AS predicted_label, k
FROM ballots
GROUP BY row_id, split, class_label, label, k
QUALIFY row_number() OVER (
    PARTITION BY row_id, k
    ORDER BY sum(if(matched, (distance = 0)::DOUBLE, 1 / nullif(distance, 0))) DESC, label
) = 1
