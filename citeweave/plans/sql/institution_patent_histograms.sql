WITH ordered AS (SELECT *, row_number() OVER () AS file_pos FROM papers),
first_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY paperid ORDER BY file_pos) AS rk
                   FROM ordered)
    WHERE rk = 1),
inst AS (
    SELECT DISTINCT paperid, institutionid AS institution_id FROM paper_author_affiliation
    WHERE institutionid IS NOT NULL)
SELECT i.institution_id, coalesce(f.patent_count, 0) AS patent_count, count(*) AS paper_count
FROM inst i JOIN first_rows f ON f.paperid = i.paperid
GROUP BY i.institution_id, coalesce(f.patent_count, 0)
