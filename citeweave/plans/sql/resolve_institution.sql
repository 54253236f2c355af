SELECT * FROM affiliations
WHERE ror IS NOT NULL AND regexp_matches(ror, '(?i)0l4km7qzz')
