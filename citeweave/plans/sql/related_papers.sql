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
nodes AS (SELECT * FROM first_rows WHERE year BETWEEN 2019 AND 2024),
refs AS (
    SELECT DISTINCT citing_paperid AS p, cited_paperid AS r FROM paperrefs
    WHERE citing_paperid <> cited_paperid AND citing_paperid IN (SELECT paperid FROM nodes)),
shared AS (
    SELECT a.p, b.p AS q, count(*) AS n FROM refs a JOIN refs b ON a.r = b.r AND a.p <> b.p GROUP BY a.p, b.p),
ranked AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY n DESC, q) AS rk FROM shared)
SELECT p AS paperid, rk AS rank, q AS related_paperid, n AS shared_references FROM ranked WHERE rk <= 10
