WITH cohort AS (
    SELECT DISTINCT paperid FROM paper_author_affiliation
    WHERE institutionid = (SELECT institution_id FROM affiliations
                           WHERE display_name = 'Lakemoor State University')
      AND paperid IN (SELECT paperid FROM paperfields WHERE fieldid = (
          SELECT fieldid FROM field_catalog WHERE display_name = 'Computer science'))),
inst AS (
    SELECT DISTINCT paperid, institutionid AS institution_id FROM paper_author_affiliation
    WHERE institutionid IS NOT NULL),
inbound AS (
    SELECT i.institution_id, count(*) AS n FROM paperrefs r JOIN inst i ON i.paperid = r.citing_paperid
    WHERE r.cited_paperid IN (SELECT paperid FROM cohort) GROUP BY i.institution_id),
outbound AS (
    SELECT i.institution_id, count(*) AS n FROM paperrefs r JOIN inst i ON i.paperid = r.cited_paperid
    WHERE r.citing_paperid IN (SELECT paperid FROM cohort) GROUP BY i.institution_id)
SELECT coalesce(a.institution_id, b.institution_id) AS institution_id,
       coalesce(a.n, 0) AS cited_by_institution, coalesce(b.n, 0) AS citing_institution
FROM inbound a FULL OUTER JOIN outbound b ON a.institution_id = b.institution_id
