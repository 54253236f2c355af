WITH keyed AS (
    SELECT lower(regexp_extract(trim(ror), '([^/]+)/*$', 1)) AS ror_id, institution_id
    FROM affiliations WHERE ror IS NOT NULL)
SELECT ror_id, count(*) AS institution_count, list_sort(list(institution_id)) AS institution_ids
FROM keyed WHERE ror_id <> '' GROUP BY ror_id
