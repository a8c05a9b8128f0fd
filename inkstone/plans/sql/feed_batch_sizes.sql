-- Valid and rejected samples per distinct message, and whether the line itself was kept.
WITH d AS (
    SELECT DISTINCT ON (msg_id) msg_id, feed, sent_at,
        regexp_replace(value, '(:\s*)(-?Infinity|NaN)', '\1"\2"', 'g') AS v
    FROM feed_messages ORDER BY msg_id
), lines AS (
    SELECT *, json_valid(v) AND json_type(v) = 'OBJECT' AS is_object FROM d
), keyed AS (
    SELECT msg_id, feed, sent_at, v, json_keys(v) AS ks FROM lines WHERE is_object
), samples_raw AS (
    SELECT msg_id, feed, sent_at, (i - 1)::INTEGER AS position, json_extract(v, '$."' || ks[i] || '"') AS s, len(ks) AS n_samples
    FROM keyed, range(1, len(ks) + 1) r(i)
), line_ok AS (
    SELECT msg_id, bool_and(json_type(s) = 'OBJECT') AS all_objects FROM samples_raw GROUP BY msg_id
), line_reasons AS (
    SELECT l.msg_id, l.feed, l.sent_at,
        CASE WHEN NOT l.is_object OR NOT coalesce(o.all_objects, true) THEN 'unparsable'
             WHEN coalesce(json_array_length(json_keys(l.v)), 0) = 0 THEN 'empty' END AS reason
    FROM lines l LEFT JOIN line_ok o USING (msg_id)
), sample_parts AS (
    SELECT r.msg_id, r.feed, r.sent_at, r.position, json_keys(r.s) AS sk,
        list_transform(json_keys(r.s), lambda k: json_extract(r.s, '$."' || k || '"')) AS sv
    FROM samples_raw r JOIN line_reasons l USING (msg_id) WHERE l.reason IS NULL
), samples AS (
    SELECT msg_id, feed, sent_at, position,
        CASE
            WHEN NOT list_contains(sk, 'label') THEN 'no_label'
            WHEN sk[-1] <> 'label' THEN 'label_not_last'
            WHEN len(sk) - 1 <> 1024 THEN 'feature_count'
            WHEN len(list_filter(sv[1:len(sv) - 1], lambda x: json_type(x) NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE'))) > 0 THEN 'non_finite'
            WHEN json_type(sv[-1]) NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                OR sv[-1]::DOUBLE <> floor(sv[-1]::DOUBLE) OR sv[-1]::DOUBLE < 0 OR sv[-1]::DOUBLE > 38 THEN 'label_range'
        END AS reason,
        sv
    FROM sample_parts
    UNION ALL
    SELECT msg_id, feed, sent_at, NULL, reason, NULL FROM line_reasons WHERE reason IS NOT NULL
)
SELECT d.msg_id, d.feed, d.sent_at,
    count(s.position) FILTER (WHERE s.reason IS NULL)::INTEGER AS samples,
    count(s.position) FILTER (WHERE s.reason IS NOT NULL)::INTEGER AS rejected,
    bool_and(s.position IS NOT NULL OR s.reason IS NULL) AS line_ok
FROM d LEFT JOIN samples s USING (msg_id)
GROUP BY d.msg_id, d.feed, d.sent_at
