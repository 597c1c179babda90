SELECT table_name, unnest(['csv', 'json', 'parquet']) AS file_format, row_no, nullif(lote, '') AS lote,
    nullif(descricao, '') AS descricao, valor_minimo, nullif(data_fim, '') AS data_fim, fetched_at
FROM (SELECT 'current_catalog' AS table_name, row_no, lote, descricao, valor_minimo FROM current_catalog
      UNION ALL BY NAME
      SELECT 'listings' AS table_name, row_no, numero_do_lote AS lote, de_contrato AS descricao, data_fim, fetched_at
      FROM listings)
