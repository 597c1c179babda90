-- uses: appraised_lots
SELECT row_no, tipo_lote, teor_detectado, COLUMNS('^contem_') FROM appraised_lots WHERE origin = 'past'
