-- Caption and file name of each per-class sample sheet.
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
), r AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, micro_batch, prediction ORDER BY position, score_id) AS rank
    FROM u
), f AS (SELECT * FROM r WHERE rank <= 10)
SELECT run_id, micro_batch, prediction,
    'Predicted: ' || ['A','B','C','D','E','F','G','H','I','J','K','L','M','N','O','P','Q','R','S','T','U','V','W','X','Y','Z','1','2','3','4','5','6','7','8','9','@','#','$','&'][prediction + 1] || ' | True: ['
        || string_agg('''' || ['A','B','C','D','E','F','G','H','I','J','K','L','M','N','O','P','Q','R','S','T','U','V','W','X','Y','Z','1','2','3','4','5','6','7','8','9','@','#','$','&'][label + 1] || '''', ', ' ORDER BY rank) || ']' AS caption,
    'predicted_class_' || replace(replace(replace(replace(['A','B','C','D','E','F','G','H','I','J','K','L','M','N','O','P','Q','R','S','T','U','V','W','X','Y','Z','1','2','3','4','5','6','7','8','9','@','#','$','&'][prediction + 1], '@', 'at'), '#', 'hash'), '$', 'dollar'), '&', 'and')
        || '.png' AS file_name
FROM f GROUP BY run_id, micro_batch, prediction
