-- Steps at which a run saves a named checkpoint, and the tag.
WITH dd AS (
    SELECT DISTINCT * FROM step_log
), dedupe AS (
    SELECT run_id, batch_time, max(n) AS n, count(*)::INTEGER AS versions,
        CASE WHEN max(n) > 0 THEN avg(accuracy) END AS accuracy,
        CASE WHEN max(n) > 0 THEN avg(loss) END AS loss,
        CASE WHEN max(n) > 0 THEN avg(precision) END AS precision,
        CASE WHEN max(n) > 0 THEN avg(recall) END AS recall,
        CASE WHEN max(n) > 0 THEN avg(f1) END AS f1
    FROM dd GROUP BY run_id, batch_time
), parsed AS (
    SELECT run_id, settings, json_valid(settings) AND json_type(settings) = 'OBJECT' AS ok FROM train_runs
), typed AS (
    SELECT run_id, settings, ok,
        CASE WHEN ok THEN list_transform(
            list_filter(json_keys(settings), lambda k: NOT list_contains(['num_samples', 'max_epochs', 'batch_size', 'learning_rate', 'ckpt_interval', 'ckpt_interval_batch', 'load_model', 'ckpt_dir', 'model_name', 'cache_path', 'verbose'], k)),
            lambda k: 'unknown_key:' || k) ELSE [] END AS unknown,
        CASE WHEN ok THEN list_filter([
            CASE WHEN json_type(settings, '$.num_samples') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'bad_type:num_samples' END,
            CASE WHEN json_type(settings, '$.max_epochs') NOT IN ('UBIGINT', 'BIGINT')
                OR json_extract(settings, '$.max_epochs')::DOUBLE <= 0 THEN 'bad_type:max_epochs' END,
            CASE WHEN json_type(settings, '$.batch_size') NOT IN ('UBIGINT', 'BIGINT')
                OR json_extract(settings, '$.batch_size')::DOUBLE <= 0 THEN 'bad_type:batch_size' END,
            CASE WHEN json_type(settings, '$.learning_rate') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                OR json_extract(settings, '$.learning_rate')::DOUBLE <= 0 THEN 'bad_type:learning_rate' END,
            CASE WHEN json_type(settings, '$.ckpt_interval') NOT IN ('UBIGINT', 'BIGINT')
                OR json_extract(settings, '$.ckpt_interval')::DOUBLE <= 0 THEN 'bad_type:ckpt_interval' END,
            CASE WHEN json_type(settings, '$.ckpt_interval_batch') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
                OR (json_type(settings, '$.ckpt_interval_batch') <> 'NULL'
                    AND json_extract(settings, '$.ckpt_interval_batch')::DOUBLE <= 0) THEN 'bad_type:ckpt_interval_batch' END,
            CASE WHEN json_type(settings, '$.load_model') <> 'VARCHAR' THEN 'bad_type:load_model' END,
            CASE WHEN json_type(settings, '$.ckpt_dir') <> 'VARCHAR' THEN 'bad_type:ckpt_dir' END,
            CASE WHEN json_type(settings, '$.model_name') <> 'VARCHAR' THEN 'bad_type:model_name' END,
            CASE WHEN json_type(settings, '$.cache_path') <> 'VARCHAR' THEN 'bad_type:cache_path' END,
            CASE WHEN json_type(settings, '$.verbose') <> 'BOOLEAN' THEN 'bad_type:verbose' END
        ], lambda x: x IS NOT NULL) ELSE [] END AS bad
    FROM parsed
), config AS (
    SELECT run_id,
        CASE WHEN ok THEN list_sort(list_concat(unknown, bad)) ELSE ['unparsable'] END AS problems,
        settings
    FROM typed
), cfg AS (
    SELECT run_id, len(problems) = 0 AS valid, problems,
        CASE WHEN len(problems) = 0 THEN floor(coalesce(json_extract(settings, '$.num_samples')::DOUBLE, 50000))::BIGINT END AS num_samples,
        CASE WHEN len(problems) = 0 THEN coalesce(json_extract(settings, '$.max_epochs')::INTEGER, 10) END AS max_epochs,
        CASE WHEN len(problems) = 0 THEN coalesce(json_extract(settings, '$.batch_size')::INTEGER, 64) END AS batch_size,
        CASE WHEN len(problems) = 0 THEN coalesce(json_extract(settings, '$.learning_rate')::DOUBLE, 0.001) END AS learning_rate,
        CASE WHEN len(problems) = 0 THEN coalesce(json_extract(settings, '$.ckpt_interval')::INTEGER, 1) END AS ckpt_interval,
        CASE WHEN len(problems) = 0 THEN
            CASE WHEN json_type(settings, '$.ckpt_interval_batch') IS NULL THEN 1000
                ELSE json_extract(settings, '$.ckpt_interval_batch')::INTEGER END END AS ckpt_interval_batch,
        CASE WHEN len(problems) = 0 THEN json_extract_string(settings, '$.load_model') END AS load_model
    FROM config
), numbered AS (
    SELECT d.*, c.num_samples, c.batch_size, c.ckpt_interval, c.ckpt_interval_batch,
        row_number() OVER (PARTITION BY d.run_id ORDER BY d.batch_time) AS step,
        c.num_samples // c.batch_size + 1 AS s
    FROM dedupe d JOIN cfg c ON d.run_id = c.run_id AND c.valid
    WHERE d.n > 0
), epochs AS (
    SELECT *, (step // s)::INTEGER AS epoch, (step - (step // s) * s)::INTEGER AS batch FROM numbered
), tagged AS (
    SELECT run_id, step, epoch, batch,
        CASE
            WHEN batch = 0 AND epoch % ckpt_interval = 0 THEN 'epoch-' || epoch
            WHEN ckpt_interval_batch IS NOT NULL AND batch > 0 AND batch % ckpt_interval_batch = 0
                THEN 'epoch-' || epoch || '-batch-' || batch
        END AS tag
    FROM epochs
)
SELECT * FROM tagged WHERE tag IS NOT NULL
