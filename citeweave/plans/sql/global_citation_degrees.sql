WITH deg AS (
    SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree
    FROM (SELECT cited_paperid AS id, 1 AS i, 0 AS o FROM paperrefs
          UNION ALL SELECT citing_paperid AS id, 0 AS i, 1 AS o FROM paperrefs)
    GROUP BY id),
citers AS (
    SELECT cited_paperid AS id, count(DISTINCT citing_paperid) AS distinct_citers
    FROM paperrefs GROUP BY cited_paperid)
SELECT d.id, d.in_degree, d.out_degree, coalesce(c.distinct_citers, 0) AS distinct_citers
FROM deg d LEFT JOIN citers c ON c.id = d.id
