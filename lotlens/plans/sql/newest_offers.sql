-- uses: issued_lots
SELECT * FROM issued_lots QUALIFY row_number() OVER (PARTITION BY auction, lote ORDER BY issued DESC, row_no DESC) = 1
