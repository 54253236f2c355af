SELECT cited_paperid, count(*) AS estimate FROM paperrefs
GROUP BY cited_paperid
HAVING count(*) >= 0.001 * (SELECT count(*) FROM paperrefs)
