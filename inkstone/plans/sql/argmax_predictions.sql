-- Arg-max prediction (first maximum) of usable samples.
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
)
SELECT score_id, run_id, micro_batch, position, label, prediction, prediction = label AS correct FROM u
