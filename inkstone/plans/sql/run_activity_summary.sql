-- Per training run: micro-batches, empty ones, steps, replays and time span.
WITH b AS (
    SELECT run_id, batch_time, count(*) AS rows, max(n) AS max_n FROM step_log GROUP BY ALL
), r AS (
    SELECT run_id, count(*) AS micro_batches, sum((max_n = 0)::INT) AS empty, sum((rows > 1)::INT) AS replayed,
        min(batch_time) AS first_time, max(batch_time) AS last_time
    FROM b GROUP BY run_id
)
SELECT t.run_id, lower(trim(t.model_name)) AS model,
    coalesce(r.micro_batches, 0)::BIGINT AS micro_batches,
    coalesce(r.empty, 0)::BIGINT AS empty,
    coalesce(r.micro_batches - r.empty, 0)::BIGINT AS steps,
    coalesce(r.replayed, 0)::BIGINT AS replayed,
    r.first_time, r.last_time
FROM train_runs t LEFT JOIN r USING (run_id)
WHERE t.split = 'train'
