SELECT DISTINCT path, page, coalesce(text, '') AS text, error FROM document_pages
