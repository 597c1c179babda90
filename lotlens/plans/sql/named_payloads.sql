SELECT path AS payload_path, try_cast(body AS JSON) AS parsed, nullif(named.uf, '') AS uf,
    nullif(named.city, '') AS codigo_cidade, nullif(named.opens, '') AS data_inicio,
        nullif(named.closes, '') AS data_fim
FROM (SELECT *, regexp_extract(path, '(?:^|/)resultados_([A-Z]{2})_(\d+)_(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)\.json$',
                               ['uf', 'city', 'opens', 'closes']) AS named
      FROM result_payloads)
