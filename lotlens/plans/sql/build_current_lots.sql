-- uses: labelled_catalog, union_listings, index_listing_files
WITH first_listings AS (
    SELECT *, [regexp_replace(upper(coalesce(n, '')), '[^A-Z0-9]', '', 'g') FOR n IN [numero_do_lote, nu_contrato]]
        AS pair
    FROM union_listings
    QUALIFY row_number() OVER (PARTITION BY pair ORDER BY origin, path, seq) = 1
), first_mentions AS (
    FROM index_listing_files QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY first_row_no) = 1
), placed AS (
    SELECT c.*, l.id, l.catalogo, regexp_replace(l.url_imagem_frente, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS image,
        coalesce(l.uf, f.uf) AS uf, coalesce(l.cidade, f.cidade) AS cidade,
        coalesce(l.codigo_cidade, f.codigo_cidade) AS codigo_cidade,
        [try_strptime(coalesce(nullif(regexp_extract(t, '\d{4}-\d\d-\d\d'), ''), regexp_extract(t, '\d\d/\d\d/\d{4}')),
                      ['%Y-%m-%d', '%d/%m/%Y'])::DATE
         FOR t IN [coalesce(l.data_inicio, f.data_inicio), coalesce(l.data_fim, f.data_fim)]] AS dates
    FROM labelled_catalog c
    LEFT JOIN first_listings l
        ON pair = [regexp_replace(upper(coalesce(n, '')), '[^A-Z0-9]', '', 'g') FOR n IN [c.lote, c.contrato]]
    LEFT JOIN first_mentions f ON f.file_id = history_file_id
)
SELECT row_no, lote, coalesce(contrato, '') AS contrato, descricao, valor_minimo, peso_g, uf, cidade, codigo_cidade,
    dates[1] AS data_inicio_norm, dates[2] AS data_fim_norm, id AS listing_lote_id,
    CASE WHEN regexp_matches(catalogo, '[^\s\pZ]') THEN 'https://arquivos.example/pdf/' || catalogo || '.pdf' END
        AS listing_catalogo_url,
    nullif(regexp_replace(image, '^/', 'https://arquivos.example/fotos/'), '') AS listing_url_imagem_frente,
    material, gold_purity, item_type, gem_group, defect_status, price_band, weight_band, minimo_por_g
FROM placed
