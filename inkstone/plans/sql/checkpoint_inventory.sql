-- Completeness of each stored checkpoint tag against the network's 73 expected chunks.
WITH t(tensor, shape, size) AS (
    VALUES ('conv1.weight', [32, 1, 3, 3], 288), ('conv1.bias', [32], 32),
        ('conv2.weight', [64, 32, 3, 3], 18432), ('conv2.bias', [64], 64),
        ('fc1.weight', [128, 4096], 524288), ('fc1.bias', [128], 128),
        ('fc2.weight', [39, 128], 4992), ('fc2.bias', [39], 39)
), e AS (
    SELECT tensor, shape::INTEGER[] AS shape, c.i::INTEGER AS chunk, least(8192, size - c.i * 8192) AS len
    FROM t, range(0, 100) c(i) WHERE c.i * 8192 < size
), d AS (
    SELECT DISTINCT ON (model_name, tag, tensor, chunk) model_name, tag, tensor, chunk, shape, len(value) AS length
    FROM checkpoint_tensors ORDER BY model_name, tag, tensor, chunk
), inv AS (
    SELECT d.model_name, d.tag,
        count(DISTINCT d.tensor)::INTEGER AS tensors,
        count(*)::INTEGER AS chunks,
        sum(d.length)::BIGINT AS parameters,
        sum(CASE WHEN e.len IS NOT NULL AND d.length = e.len AND d.shape = e.shape THEN 1 ELSE 0 END) = 73
            AND count(*) = 73 AND sum(d.length) = 548263 AS complete
    FROM d LEFT JOIN e ON d.tensor = e.tensor AND d.chunk = e.chunk
    GROUP BY d.model_name, d.tag
)
SELECT * FROM inv
