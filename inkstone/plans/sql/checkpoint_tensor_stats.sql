-- Per stored tensor: distinct chunks, weights, min, max, mean and L2 norm.
WITH d AS (
    SELECT DISTINCT ON (model_name, tag, tensor, chunk) model_name, tag, tensor, chunk, value
    FROM checkpoint_tensors ORDER BY model_name, tag, tensor, chunk
), x AS (
    SELECT model_name, tag, tensor, chunk, unnest(value)::DOUBLE AS w FROM d
)
SELECT model_name, tag, tensor, count(DISTINCT chunk)::INTEGER AS chunks, count(*) AS "values",
    min(w) AS min, max(w) AS max, avg(w) AS mean, sqrt(sum(w * w)) AS l2
FROM x GROUP BY ALL
