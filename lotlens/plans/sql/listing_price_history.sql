-- uses: parse_listing_amounts, normalize_listing_text
WITH sightings AS (
    SELECT lot_key, contract_key, fetched_at::TIMESTAMPTZ AS seen, arg_max(valor_num, row_no) AS valor_num
    FROM listings JOIN parse_listing_amounts USING (row_no) JOIN normalize_listing_text USING (row_no)
    WHERE lot_key <> '' AND contract_key <> '' AND fetched_at IS NOT NULL AND valor_num IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, valor_num IS DISTINCT FROM lag(valor_num) OVER (PARTITION BY lot_key, contract_key ORDER BY seen) AS moved
    FROM sightings
), runs AS (
    SELECT *, (count_if(moved) OVER (PARTITION BY lot_key, contract_key ORDER BY seen))::INT AS version_no FROM compared
)
SELECT lot_key, contract_key, version_no, valor_num, min(seen) AS valid_from, max(seen) AS last_seen,
    lead(min(seen)) OVER versions AS valid_to, count(*) AS sightings,
    valor_num / nullif(lag(valor_num) OVER versions, 0) AS price_ratio
FROM runs
GROUP BY lot_key, contract_key, version_no, valor_num
WINDOW versions AS (PARTITION BY lot_key, contract_key ORDER BY version_no)
