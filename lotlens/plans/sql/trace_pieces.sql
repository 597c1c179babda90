WITH RECURSIVE lots AS (
    SELECT row_no, lote, nullif(contrato, '') AS contrato,
        nullif(regexp_extract(pdf_path, '\d{20,}'), '')[:-15] AS auction
    FROM catalog_lots
), links AS (
    SELECT a.row_no AS here, b.row_no AS there FROM lots a JOIN lots b USING (contrato)
    UNION SELECT a.row_no, b.row_no FROM lots a JOIN lots b USING (auction, lote)
), reached AS (
    SELECT row_no, row_no AS there FROM lots
    UNION SELECT row_no, links.there FROM reached JOIN links ON here = reached.there
)
SELECT reached.row_no, min(there) AS piece_id, count(DISTINCT auction) AS piece_auctions,
    count(DISTINCT contrato) AS piece_contracts
FROM reached JOIN lots ON lots.row_no = there
GROUP BY reached.row_no
