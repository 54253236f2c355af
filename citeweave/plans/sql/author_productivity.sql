WITH members AS (
    SELECT DISTINCT paperid, authorid FROM author_papers WHERE authorid IS NOT NULL),
co AS (
    SELECT a.authorid, count(DISTINCT b.authorid) AS coauthor_count
    FROM members a JOIN members b ON a.paperid = b.paperid AND a.authorid <> b.authorid
    GROUP BY a.authorid)
SELECT m.authorid, count(*) AS paper_count, coalesce(max(co.coauthor_count), 0) AS coauthor_count
FROM members m LEFT JOIN co ON co.authorid = m.authorid
GROUP BY m.authorid
