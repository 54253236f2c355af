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
    WHERE rk = 1),
ranked AS (
    SELECT year, paperid, citation_count,
           row_number() OVER (PARTITION BY year ORDER BY citation_count DESC NULLS LAST, paperid) AS rank
    FROM first_rows WHERE year IS NOT NULL AND is_retracted = false)
SELECT year, CAST(rank AS INTEGER) AS rank, paperid, citation_count FROM ranked WHERE rank <= 10
