WITH members AS (
    SELECT DISTINCT paperid, institutionid FROM paper_author_affiliation
    WHERE institutionid IS NOT NULL),
sizes AS (SELECT paperid, count(*) AS n FROM members GROUP BY paperid),
eligible AS (
    SELECT m.* FROM members m JOIN sizes s ON s.paperid = m.paperid WHERE s.n BETWEEN 2 AND 20)
SELECT a.institutionid AS source, b.institutionid AS target, count(*) AS weight
FROM eligible a JOIN eligible b ON a.paperid = b.paperid AND a.institutionid < b.institutionid
GROUP BY a.institutionid, b.institutionid
