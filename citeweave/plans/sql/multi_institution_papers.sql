SELECT paperid, count(DISTINCT institutionid) AS institution_count,
       count(DISTINCT authorid) AS author_count
FROM paper_author_affiliation
GROUP BY paperid
HAVING count(DISTINCT institutionid) > 20
