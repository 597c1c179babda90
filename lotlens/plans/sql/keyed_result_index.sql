-- uses: load_result_index
SELECT *, trim(coalesce(codigo_centralizadora, '')) || '|' || nullif(trim(co_leilao), '') || '|' || dt_inicio
    AS metadata_key
FROM load_result_index
