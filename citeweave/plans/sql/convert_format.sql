SELECT * FROM affiliations
