-- One row per (run_id, batch_time), collapsing repeated log rows.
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
)
SELECT * FROM dedupe
