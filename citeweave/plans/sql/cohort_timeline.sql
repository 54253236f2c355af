WITH inst AS (
    SELECT institution_id FROM affiliations
    WHERE regexp_matches(ror, '(?i)0l4km7qzz') AND display_name = 'Lakemoor State University'),
cohort AS (
    SELECT DISTINCT paperid FROM paper_author_affiliation
    WHERE institutionid IN (SELECT institution_id FROM inst)
      AND paperid IN (SELECT paperid FROM paperfields WHERE fieldid IN (
          SELECT fieldid FROM field_catalog WHERE display_name = 'Computer science'))),
ordered AS (SELECT *, row_number() OVER () AS file_pos FROM papers),
first_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY paperid ORDER BY file_pos) AS rk
                   FROM ordered WHERE paperid IN (SELECT paperid FROM cohort))
    WHERE rk = 1)
SELECT year, count(*) AS paper_count
FROM first_rows
WHERE year >= 2014 AND is_retracted = false
GROUP BY year
