WITH known AS (SELECT DISTINCT paperid FROM papers),
issues AS (
    SELECT 'repeated' AS issue, CAST(count(*) - (SELECT count(*) FROM (
        SELECT DISTINCT citing_paperid, cited_paperid FROM paperrefs)) AS BIGINT) AS row_count
    FROM paperrefs
    UNION ALL SELECT 'self', count(*) FROM paperrefs WHERE citing_paperid = cited_paperid
    UNION ALL SELECT 'forward', count(*) FROM paperrefs WHERE ref_year > year
    UNION ALL SELECT 'dangling_cited', count(*) FROM paperrefs
        WHERE cited_paperid NOT IN (SELECT paperid FROM known)
    UNION ALL SELECT 'dangling_citing', count(*) FROM paperrefs
        WHERE citing_paperid NOT IN (SELECT paperid FROM known)
    UNION ALL SELECT 'null_year', count(*) FROM paperrefs WHERE year IS NULL OR ref_year IS NULL
    UNION ALL SELECT 'bad_diff', count(*) FROM paperrefs
        WHERE year IS NOT NULL AND ref_year IS NOT NULL AND year_diff IS NOT NULL
          AND year_diff <> year - ref_year)
SELECT issue, row_count FROM issues
