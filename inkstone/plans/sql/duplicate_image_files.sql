-- Groups of two or more non-empty files with identical bytes.
WITH known(folder, label) AS (
    SELECT s, i::INTEGER - 1 FROM unnest(['A','B','C','D','E','F','G','H','I','J','K','L','M','N','O','P','Q','R','S','T','U','V','W','X','Y','Z','1','2','3','4','5','6','7','8','9','@','#','$','&']) WITH ORDINALITY AS x(s, i)
    UNION ALL SELECT '0', 14
), f AS (
    SELECT path, length, content, string_split(path, '/')[-3] AS split, string_split(path, '/')[-2] AS folder
    FROM glyph_files
), g AS (
    SELECT f.content, count(*)::INTEGER AS files, min(f.path) AS first_path, list_sort(list(f.path)) AS paths,
        count(DISTINCT f.split) > 1 AS cross_split,
        list_sort(list(DISTINCT k.label) FILTER (WHERE k.label IS NOT NULL)) AS labels
    FROM f LEFT JOIN known k ON f.folder = k.folder
    WHERE f.length > 0
    GROUP BY f.content
)
SELECT first_path, files, paths, cross_split, coalesce(labels, []) AS labels FROM g WHERE files >= 2
