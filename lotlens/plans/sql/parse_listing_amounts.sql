WITH texts AS (
    SELECT row_no,
        regexp_extract(regexp_replace(valor, '[\s\v\x{85}\pZ]+', ' ', 'g'), '^R\$ ?([\d.,]+) ?$', 1) AS price,
        regexp_extract(regexp_replace(de_contrato, '[\s\v\x{85}\pZ]+', ' ', 'g'),
            '(?i)PESO ?[^:]{0,50} ?LOTE ?: ?([\d.,]+) ?G', 1) AS weight
    FROM listings
)
SELECT row_no, try_cast(replace(replace(price, '.', ''), ',', '.') AS DOUBLE) AS valor_num,
    try_cast(replace(replace(weight, '.', ''), ',', '.') AS DOUBLE) AS peso_g
FROM texts
