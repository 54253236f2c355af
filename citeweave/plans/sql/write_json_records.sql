SELECT authorid, display_name, paperid FROM author_papers
