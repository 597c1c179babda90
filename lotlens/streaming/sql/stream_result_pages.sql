-- uses: parse_results
SELECT * FROM parse_results
