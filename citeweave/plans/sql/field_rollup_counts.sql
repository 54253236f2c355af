WITH ordered AS (SELECT *, row_number() OVER () AS file_pos FROM papers),
first_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY paperid ORDER BY file_pos) AS rk
                   FROM ordered)
    WHERE rk = 1),
tops AS (
    SELECT DISTINCT pf.paperid, coalesce(fc.parent_fieldid, fc.fieldid) AS fieldid
    FROM paperfields pf JOIN field_catalog fc ON fc.fieldid = pf.fieldid),
counts AS (
    SELECT t.fieldid, f.year, count(*) AS paper_count
    FROM tops t JOIN first_rows f ON f.paperid = t.paperid
    WHERE f.year IS NOT NULL
    GROUP BY t.fieldid, f.year)
SELECT c.fieldid, fc.display_name AS field_name, c.year, c.paper_count
FROM counts c LEFT JOIN field_catalog fc ON fc.fieldid = c.fieldid
