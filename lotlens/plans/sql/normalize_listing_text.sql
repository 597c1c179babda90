-- DuckDB has no NFKD, so the compatibility characters of Portuguese print are spelled out.
SELECT row_no, trim(regexp_replace(coalesce(de_contrato, ''), '[\s\v\x{85}\pZ]+', ' ', 'g')) AS spaced,
    upper(strip_accents(translate(replace(coalesce(de_contrato, ''), 'ﬁ', 'fi'), 'ªº' || chr(160), 'ao '))) AS folded,
    regexp_replace(upper(coalesce(numero_do_lote, '')), '[^A-Z0-9]', '', 'g') AS lot_key,
    regexp_replace(upper(coalesce(nu_contrato, '')), '[^A-Z0-9]', '', 'g') AS contract_key
FROM listings
