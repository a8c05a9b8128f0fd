-- Label of every file in a known class folder.
WITH known(folder, label) AS (
    SELECT s, i::INTEGER - 1 FROM unnest(['A','B','C','D','E','F','G','H','I','J','K','L','M','N','O','P','Q','R','S','T','U','V','W','X','Y','Z','1','2','3','4','5','6','7','8','9','@','#','$','&']) WITH ORDINALITY AS x(s, i)
    UNION ALL SELECT '0', 14
), f AS (
    SELECT path, length, content, string_split(path, '/')[-3] AS split, string_split(path, '/')[-2] AS folder
    FROM glyph_files
)
SELECT f.path, f.folder, k.label FROM f JOIN known k ON f.folder = k.folder
