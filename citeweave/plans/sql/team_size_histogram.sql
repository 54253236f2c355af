WITH sizes AS (
    SELECT paperid, count(DISTINCT authorid) AS team_size FROM author_papers
    WHERE authorid IS NOT NULL GROUP BY paperid)
SELECT team_size, count(*) AS paper_count FROM sizes GROUP BY team_size
