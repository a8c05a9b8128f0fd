-- Accuracy, mean loss, macro precision and recall and their harmonic F1 per run and micro-batch.
WITH s AS (
    SELECT DISTINCT ON (score_id) * FROM score_log ORDER BY score_id
), v AS (
    SELECT *,
        CASE
            WHEN label IS NULL THEN 'label_missing'
            WHEN label < 0 OR label > 38 THEN 'label_range'
            WHEN logits IS NULL THEN 'logits_missing'
            WHEN len(logits) <> 39 THEN 'logits_length'
            WHEN len(list_filter(logits, lambda z: z IS NULL OR isnan(z))) > 0 THEN 'logits_nan'
        END AS reason
    FROM s
), u AS (
    SELECT score_id, run_id, model_name, tag, micro_batch, position, label, logits,
        (list_position(logits, list_max(logits)) - 1)::INTEGER AS prediction,
        (list_max(logits)::DOUBLE - logits[label + 1]::DOUBLE)
            + ln(list_sum(list_transform(logits, lambda z: exp(z::DOUBLE - list_max(logits)::DOUBLE)))) AS loss
    FROM v WHERE reason IS NULL
), grp AS (
    SELECT {'run_id': run_id, 'micro_batch': micro_batch} AS g, label, prediction, loss FROM u
), cls AS (
    SELECT g, c, sum(actual) AS actual, sum(predicted) AS predicted, sum(correct) AS correct FROM (
        SELECT g, label AS c, 1 AS actual, 0 AS predicted, (label = prediction)::INT AS correct FROM grp
        UNION ALL
        SELECT g, prediction AS c, 0, 1, 0 FROM grp
    ) GROUP BY g, c
), macro AS (
    SELECT g,
        avg(CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END) AS precision,
        avg(CASE WHEN actual > 0 THEN correct / actual ELSE 0 END) AS recall
    FROM cls GROUP BY g
), tot AS (
    SELECT g, count(*) AS n, avg((label = prediction)::INT) AS accuracy, avg(loss) AS loss FROM grp GROUP BY g
)
SELECT tot.g.run_id AS run_id, tot.g.micro_batch AS micro_batch, n, accuracy, loss, precision, recall,
    CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM tot JOIN macro USING (g)
