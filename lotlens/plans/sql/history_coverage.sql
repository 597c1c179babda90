-- uses: build_historical_lots
SELECT count(*) AS lot_rows, count(DISTINCT data) AS distinct_dates, count(DISTINCT auction_key) AS auctions,
    count(DISTINCT auction_key) FILTER (auction_has_results) AS auctions_with_results,
    count(*) FILTER (sold) AS sold_rows, count(*) FILTER (auction_has_results AND NOT sold) AS unsold_rows,
    count(*) FILTER (NOT auction_has_results) AS unknown_rows, min(data) AS min_date, max(data) AS max_date
FROM (SELECT *, coalesce(auction_date, catalog_date) AS data FROM build_historical_lots)
