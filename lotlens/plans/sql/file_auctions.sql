-- uses: decode_file_ids, merge_file_indexes, keyed_result_index
SELECT name, file_id, coalesce(metadata_key, valid_prefix, '') AS auction_key,
    metadata_key IS NOT NULL AS from_metadata,
    coalesce(m.dt_inicio, valid_date) AS auction_date, m.uf, cidade, m.co_leilao, valid_stamp
FROM decode_file_ids
LEFT JOIN (FROM merge_file_indexes QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY log_row_no) = 1) m
    USING (file_id)
LEFT JOIN keyed_result_index USING (file_id)
