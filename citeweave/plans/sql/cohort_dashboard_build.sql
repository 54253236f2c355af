WITH cohort AS (
    SELECT DISTINCT paperid FROM paper_author_affiliation
    WHERE institutionid = (SELECT institution_id FROM affiliations
                           WHERE display_name = 'Lakemoor State University')
      AND paperid IN (SELECT paperid FROM paperfields WHERE fieldid = (
          SELECT fieldid FROM field_catalog WHERE display_name = 'Computer science'))),
ordered AS (SELECT *, row_number() OVER () AS file_pos FROM papers),
first_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY paperid ORDER BY file_pos) AS rk
                   FROM ordered WHERE paperid IN (SELECT paperid FROM cohort))
    WHERE rk = 1)
SELECT year, coalesce(patent_count, 0) AS patent_count, count(*) AS paper_count
FROM first_rows WHERE year >= 2014 AND is_retracted = false
GROUP BY year, coalesce(patent_count, 0)
