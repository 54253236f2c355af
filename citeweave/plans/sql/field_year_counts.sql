WITH ordered AS (SELECT *, row_number() OVER () AS file_pos FROM papers),
first_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY paperid ORDER BY file_pos) AS rk
                   FROM ordered)
    WHERE rk = 1),
fields AS (SELECT DISTINCT paperid, fieldid FROM paperfields)
SELECT x.fieldid, f.year, count(*) AS paper_count
FROM fields x JOIN first_rows f ON f.paperid = x.paperid
WHERE f.year IS NOT NULL
GROUP BY x.fieldid, f.year
