WITH cohort AS (
    SELECT DISTINCT paperid FROM paper_author_affiliation
    WHERE institutionid = (SELECT institution_id FROM affiliations
                           WHERE display_name = 'Lakemoor State University')
      AND paperid IN (SELECT paperid FROM paperfields WHERE fieldid = (
          SELECT fieldid FROM field_catalog WHERE display_name = 'Computer science'))),
recent AS (
    SELECT DISTINCT paperid FROM papers
    WHERE paperid IN (SELECT paperid FROM cohort) AND year >= 2019 AND is_retracted = false),
authorships AS (
    SELECT DISTINCT authorid, display_name, paperid FROM author_papers
    WHERE paperid IN (SELECT paperid FROM recent)
      AND authorid IS NOT NULL AND display_name IS NOT NULL),
members AS (SELECT DISTINCT paperid, authorid FROM authorships),
sizes AS (SELECT paperid, count(*) AS team_size FROM members GROUP BY paperid),
eligible AS (
    SELECT m.paperid, m.authorid FROM members m JOIN sizes s ON s.paperid = m.paperid
    WHERE s.team_size BETWEEN 2 AND 60),
pairs AS (
    SELECT a.paperid, a.authorid AS source, b.authorid AS target
    FROM eligible a JOIN eligible b ON a.paperid = b.paperid AND a.authorid < b.authorid),
links AS (
    SELECT source, target, count(*) AS weight, list_sort(list(paperid)) AS shared_papers
    FROM pairs GROUP BY source, target),
linked AS (SELECT source AS authorid FROM links UNION SELECT target AS authorid FROM links),
collab AS (
    SELECT authorid, count(*) AS collaborator_count
    FROM (SELECT source AS authorid FROM links UNION ALL SELECT target AS authorid FROM links)
    GROUP BY authorid),
nodes AS (
    SELECT a.authorid AS id, min(a.display_name) AS name,
           count(DISTINCT a.paperid) AS paper_count,
           coalesce(max(c.collaborator_count), 0) AS collaborator_count, 'author' AS type
    FROM authorships a LEFT JOIN collab c ON c.authorid = a.authorid
    WHERE a.paperid IN (SELECT paperid FROM eligible)
      AND a.authorid IN (SELECT authorid FROM linked)
    GROUP BY a.authorid)
SELECT authorid, display_name, paperid FROM authorships
