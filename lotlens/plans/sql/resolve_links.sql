SELECT row_no,
    nullif(regexp_replace(regexp_replace(COLUMNS('^url_imagem.*'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
        '^/', 'https://arquivos.example/fotos/'), '') AS "\0",
    CASE WHEN regexp_matches(edital, '[^\s\pZ]') THEN 'https://arquivos.example/pdf/' || edital || '.pdf' END
        AS edital_url,
    CASE WHEN regexp_matches(catalogo, '[^\s\pZ]') THEN 'https://arquivos.example/pdf/' || catalogo || '.pdf' END
        AS catalogo_url,
    'https://arquivos.example/busca' AS search_url
FROM listings
