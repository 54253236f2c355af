WITH cohort AS (
    SELECT DISTINCT paperid FROM paper_author_affiliation
    WHERE institutionid = (SELECT institution_id FROM affiliations
                           WHERE display_name = 'Lakemoor State University')
      AND paperid IN (SELECT paperid FROM paperfields WHERE fieldid = (
          SELECT fieldid FROM field_catalog WHERE display_name = 'Computer science'))),
recent AS (
    SELECT DISTINCT paperid FROM papers
    WHERE paperid IN (SELECT paperid FROM cohort) AND year >= 2019 AND is_retracted = false),
members AS (
    SELECT DISTINCT paperid, authorid FROM author_papers
    WHERE paperid IN (SELECT paperid FROM recent)
      AND authorid IS NOT NULL AND display_name IS NOT NULL),
ordered AS (SELECT *, row_number() OVER () AS file_pos FROM papers),
first_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY paperid ORDER BY file_pos) AS rk
                   FROM ordered)
    WHERE rk = 1)
SELECT m.authorid, f.year, count(*) AS paper_count
FROM members m JOIN first_rows f ON f.paperid = m.paperid
WHERE f.year IS NOT NULL
GROUP BY m.authorid, f.year
