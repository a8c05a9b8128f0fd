-- Per-class precision and recall of each run.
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
), c AS (
    SELECT run_id, cls, sum(actual) AS actual, sum(predicted) AS predicted, sum(correct) AS correct FROM (
        SELECT run_id, label AS cls, 1 AS actual, 0 AS predicted, (label = prediction)::INT AS correct FROM u
        UNION ALL
        SELECT run_id, prediction, 0, 1, 0 FROM u
    ) GROUP BY ALL
)
SELECT run_id, cls::INTEGER AS label, ['A','B','C','D','E','F','G','H','I','J','K','L','M','N','O','P','Q','R','S','T','U','V','W','X','Y','Z','1','2','3','4','5','6','7','8','9','@','#','$','&'][cls + 1] AS symbol, actual, predicted, correct,
    CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END AS precision,
    CASE WHEN actual > 0 THEN correct / actual ELSE 0 END AS recall
FROM c
