WITH parsed AS (
    SELECT source_file, row_index,
           CASE WHEN regexp_replace(PaperID, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(PaperID, '^\s+|\s+$', '', 'g') END AS k,
           CASE WHEN (regexp_full_match(regexp_replace(Year, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Year, '^\s+|\s+$', '', 'g') AS DOUBLE))) THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(Year, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS y,
           CASE WHEN (regexp_full_match(regexp_replace(Patent_Count, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Patent_Count, '^\s+|\s+$', '', 'g') AS DOUBLE))) THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(Patent_Count, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS patent_raw
    FROM extract_rows),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY source_file, row_index) AS rk
                   FROM parsed WHERE k IS NOT NULL)
    WHERE rk = 1),
timeline AS (SELECT y AS year, count(*) AS paper_count FROM firsts WHERE y IS NOT NULL GROUP BY y),
merged AS (SELECT k, max(coalesce(patent_raw, 0)) AS patent_count FROM parsed WHERE k IS NOT NULL GROUP BY k),
hist AS (SELECT patent_count, count(*) AS paper_count FROM merged GROUP BY patent_count)
SELECT {'title': 'Papers by year and patent citations overall',
        'description': 'Holds the number of papers in each year and one histogram over all years.',
        'interaction_note': 'The histogram has no breakdown by year; the by-year document has one.',
        'total_unique_papers': (SELECT count(*) FROM merged)} AS metadata,
       (SELECT list({'year': year, 'paper_count': paper_count} ORDER BY year) FROM timeline) AS timeline,
       (SELECT list({'patent_count': patent_count, 'paper_count': paper_count} ORDER BY patent_count) FROM hist)
           AS defaultPatentHistogram
