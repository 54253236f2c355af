WITH names AS (
    SELECT DISTINCT authorid, display_name FROM author_papers
    WHERE authorid IS NOT NULL AND display_name IS NOT NULL)
SELECT authorid, count(*) AS name_count, list_sort(list(display_name)) AS names
FROM names GROUP BY authorid HAVING count(*) >= 2
