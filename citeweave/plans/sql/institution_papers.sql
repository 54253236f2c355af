SELECT DISTINCT paperid FROM paper_author_affiliation
WHERE institutionid = (SELECT institution_id FROM affiliations
                       WHERE display_name = 'Lakemoor State University')
