WITH RECURSIVE cohort AS (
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
links AS (
    SELECT citing_paperid AS source, cited_paperid AS target, year, ref_year, year_diff,
           'citation' AS type
    FROM paperrefs
    WHERE year BETWEEN 2019 AND 2024
      AND citing_paperid IN (SELECT paperid FROM nodes)
      AND cited_paperid IN (SELECT paperid FROM nodes)),
deg AS (
    SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree
    FROM (SELECT target AS id, 1 AS i, 0 AS o FROM links
          UNION ALL SELECT source AS id, 0 AS i, 1 AS o FROM links)
    GROUP BY id),
graph_nodes AS (
    SELECT n.paperid AS id, n.year, n.citation_count, n.reference_count, n.patent_count,
           n.doctype, n.is_retracted, n.team_size, n.institution_count,
           coalesce(d.in_degree, 0) AS in_degree, coalesce(d.out_degree, 0) AS out_degree,
           coalesce(d.in_degree, 0) + coalesce(d.out_degree, 0) AS total_degree
    FROM nodes n LEFT JOIN deg d ON d.id = n.paperid)
, edges AS (
    SELECT DISTINCT source AS u, target AS v FROM links WHERE source <> target
    UNION SELECT DISTINCT target AS u, source AS v FROM links WHERE source <> target),
reach(id, comp) AS (
    SELECT id, id FROM graph_nodes
    UNION
    SELECT e.v, r.comp FROM reach r JOIN edges e ON e.u = r.id),
labels AS (SELECT id, min(comp) AS component FROM reach GROUP BY id),
sizes AS (SELECT component, count(*) AS component_size FROM labels GROUP BY component)
SELECT l.id, l.component, s.component_size FROM labels l JOIN sizes s USING (component)
