WITH RECURSIVE plain AS (
    SELECT DISTINCT paperid, regexp_replace(lower(title), '[^\p{L}\p{Nd}]', '', 'g') AS t
    FROM paper_titles WHERE title IS NOT NULL),
links AS (
    SELECT DISTINCT a.paperid AS u, b.paperid AS v
    FROM (SELECT DISTINCT p.paperid, t, authorid FROM plain p JOIN paper_author_affiliation USING (paperid)) a
    JOIN (SELECT DISTINCT p.paperid, t, authorid FROM plain p JOIN paper_author_affiliation USING (paperid)) b
      ON a.t = b.t AND a.authorid = b.authorid AND a.t <> ''),
reached AS (
    SELECT paperid AS id, paperid AS other FROM plain
    UNION SELECT r.id, l.v FROM reached r JOIN links l ON l.u = r.other),
works AS (SELECT id, min(other) AS work_id FROM reached GROUP BY id)
SELECT id AS paperid, work_id, count(*) OVER (PARTITION BY work_id) AS version_count FROM works
