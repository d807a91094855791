SELECT * FROM current_pages
