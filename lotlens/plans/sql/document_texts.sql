-- uses: distinct_pages
SELECT path, count(*) AS pages, string_agg(text, chr(10) ORDER BY page) AS text, count(error) > 0 AS broken
FROM distinct_pages
GROUP BY path
