WITH parsed AS (
    SELECT source_file, row_index, PaperID, Date,
           CASE WHEN regexp_replace(PaperID, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(PaperID, '^\s+|\s+$', '', 'g') END AS k,
           CASE WHEN (regexp_full_match(regexp_replace(Year, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Year, '^\s+|\s+$', '', 'g') AS DOUBLE))) THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(Year, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS y,
           CASE WHEN (regexp_full_match(regexp_replace(Cited_By_Count, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Cited_By_Count, '^\s+|\s+$', '', 'g') AS DOUBLE))) THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(Cited_By_Count, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS cited_by_count,
           CASE WHEN (regexp_full_match(regexp_replace(Reference_Count, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Reference_Count, '^\s+|\s+$', '', 'g') AS DOUBLE))) THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(Reference_Count, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS reference_count,
           CASE WHEN (regexp_full_match(regexp_replace(Citation_Count, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Citation_Count, '^\s+|\s+$', '', 'g') AS DOUBLE))) THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(Citation_Count, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS citation_count,
           CASE WHEN (regexp_full_match(regexp_replace(Patent_Count, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Patent_Count, '^\s+|\s+$', '', 'g') AS DOUBLE))) THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(Patent_Count, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS patent_raw
    FROM extract_rows),
merged AS (
    SELECT k AS paperid,
           first(y ORDER BY source_file, row_index) FILTER (WHERE y IS NOT NULL) AS year,
           first(Date ORDER BY source_file, row_index) FILTER (WHERE Date IS NOT NULL) AS date,
           max(cited_by_count) AS cited_by_count, max(reference_count) AS reference_count,
           max(citation_count) AS citation_count, max(coalesce(patent_raw, 0)) AS patent_count
    FROM parsed WHERE k IS NOT NULL GROUP BY k)
SELECT paperid, year, date, cited_by_count, reference_count, citation_count, patent_count
FROM merged
