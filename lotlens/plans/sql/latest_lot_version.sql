-- uses: file_auctions
SELECT auction_key, lote, row_no, valid_stamp AS catalog_ts, contrato, descricao, valor_minimo, peso_g,
    count(*) OVER (PARTITION BY auction_key, lote) AS version_rows
FROM catalog_lots JOIN file_auctions ON name = pdf_path
QUALIFY row_number() OVER (PARTITION BY auction_key, lote ORDER BY valid_stamp DESC NULLS FIRST, row_no DESC) = 1
