WITH checked AS (
    SELECT source_file, row_index,
           list_sort(list_distinct(list_filter([
            CASE WHEN CASE WHEN regexp_replace(PaperID, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(PaperID, '^\s+|\s+$', '', 'g') END IS NULL THEN 'missing_id' END,
            CASE WHEN NOT (Year IS NULL OR (regexp_full_match(regexp_replace(Year, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Year, '^\s+|\s+$', '', 'g') AS DOUBLE)))) THEN 'bad_year' END,
            CASE WHEN NOT (Cited_By_Count IS NULL OR (regexp_full_match(regexp_replace(Cited_By_Count, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Cited_By_Count, '^\s+|\s+$', '', 'g') AS DOUBLE)))) THEN 'bad_cited_by_count' END,
            CASE WHEN NOT (Reference_Count IS NULL OR (regexp_full_match(regexp_replace(Reference_Count, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Reference_Count, '^\s+|\s+$', '', 'g') AS DOUBLE)))) THEN 'bad_reference_count' END,
            CASE WHEN NOT (Citation_Count IS NULL OR (regexp_full_match(regexp_replace(Citation_Count, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Citation_Count, '^\s+|\s+$', '', 'g') AS DOUBLE)))) THEN 'bad_citation_count' END,
            CASE WHEN NOT (Patent_Count IS NULL OR (regexp_full_match(regexp_replace(Patent_Count, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(Patent_Count, '^\s+|\s+$', '', 'g') AS DOUBLE)))) THEN 'bad_patent_count' END], lambda x: x IS NOT NULL))) AS reasons
    FROM extract_rows)
SELECT source_file, row_index, reasons FROM checked WHERE len(reasons) > 0
