WITH cohort AS (
    SELECT DISTINCT paperid FROM paper_author_affiliation
    WHERE institutionid = (SELECT institution_id FROM affiliations
                           WHERE display_name = 'Lakemoor State University')
      AND paperid IN (SELECT paperid FROM paperfields WHERE fieldid = (
          SELECT fieldid FROM field_catalog WHERE display_name = 'Computer science')))
SELECT paperid, year, date, cited_by_count, reference_count, citation_count, patent_count
FROM papers
WHERE paperid IN (SELECT paperid FROM cohort) AND year >= 2014 AND is_retracted = false
