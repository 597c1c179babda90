-- uses: index_listing_files
SELECT file_id, tipo, download_ok, path
FROM index_listing_files
QUALIFY row_number() OVER (
    PARTITION BY file_id
    ORDER BY tipo <> 'edital', tipo <> 'catalogo', tipo = 'arquivo_publicado', download_ok DESC, first_row_no, tipo) = 1
