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
years AS (
    SELECT paperid, year FROM (SELECT *, row_number() OVER (PARTITION BY paperid ORDER BY file_pos) AS k FROM ordered)
    WHERE k = 1 AND year IS NOT NULL),
cites AS (
    SELECT DISTINCT citing_paperid AS q, cited_paperid AS r FROM paperrefs WHERE citing_paperid <> cited_paperid),
later AS (SELECT c.q, c.r, y.year FROM cites c JOIN years y ON y.paperid = c.q),
direct AS (
    SELECT DISTINCT n.paperid AS p, l.q FROM nodes n JOIN later l ON l.r = n.paperid WHERE l.year >= n.year),
through AS (
    SELECT DISTINCT n.paperid AS p, l.q FROM nodes n JOIN cites o ON o.q = n.paperid JOIN later l ON l.r = o.r
    WHERE l.year >= n.year AND l.q <> n.paperid),
seen AS (
    SELECT coalesce(d.p, t.p) AS p, d.q IS NOT NULL AS focal, t.q IS NOT NULL AS refs
    FROM direct d FULL JOIN through t ON d.p = t.p AND d.q = t.q),
counts AS (
    SELECT p, count(*) FILTER (focal AND NOT refs) AS f, count(*) FILTER (focal AND refs) AS b,
           count(*) FILTER (refs AND NOT focal) AS r, count(*) AS total
    FROM seen GROUP BY p)
SELECT n.paperid AS id, coalesce(f, 0) AS only_focal, coalesce(b, 0) AS focal_and_refs, coalesce(r, 0) AS only_refs,
       (f - b) / total AS disruption
FROM nodes n LEFT JOIN counts c ON c.p = n.paperid
