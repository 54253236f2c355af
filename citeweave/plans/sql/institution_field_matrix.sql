WITH inst AS (
    SELECT DISTINCT paperid, institutionid AS institution_id FROM paper_author_affiliation
    WHERE institutionid IS NOT NULL),
fields AS (SELECT DISTINCT paperid, fieldid FROM paperfields)
SELECT i.institution_id, x.fieldid, count(*) AS paper_count
FROM inst i JOIN fields x ON x.paperid = i.paperid
GROUP BY i.institution_id, x.fieldid
