-- uses: parse_listing_amounts
SELECT to_timestamp(floor(epoch(fetched_at) / 21600) * 21600) AS window_start, coalesce(source_uf, 'NA') AS uf,
    count(*) AS listing_rows, coalesce(sum(valor_num), 0) AS offer_value,
        count(*) FILTER (valor_num IS NULL) AS unpriced_rows,
    max(fetched_at) AS last_fetched_at
FROM listings JOIN parse_listing_amounts USING (row_no)
WHERE fetched_at IS NOT NULL
GROUP BY ALL
