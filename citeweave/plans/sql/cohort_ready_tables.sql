WITH cohort AS (
    SELECT DISTINCT paperid FROM paper_author_affiliation
    WHERE institutionid = (SELECT institution_id FROM affiliations WHERE display_name = 'Lakemoor State University')
      AND paperid IN (SELECT paperid FROM paperfields WHERE fieldid = (
          SELECT fieldid FROM field_catalog WHERE display_name = 'Computer science'))),
keys AS (
    SELECT 'papers' AS table_name, paperid FROM papers
    UNION ALL SELECT 'paperrefs', citing_paperid FROM paperrefs
    UNION ALL SELECT 'paper_author_affiliation', paperid FROM paper_author_affiliation
    UNION ALL SELECT 'author_papers', paperid FROM author_papers
    UNION ALL SELECT 'paperfields', paperid FROM paperfields)
SELECT table_name, count(*) AS row_count, count(*) FILTER (paperid IN (SELECT paperid FROM cohort)) AS cohort_row_count
FROM keys GROUP BY table_name
