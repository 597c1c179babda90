-- uses: document_texts
WITH cut AS (
    SELECT path, string_split(regexp_replace(
        ' ' || regexp_replace(text, '[\s\v\x{85}\pZ]+', '  ', 'g') || ' ',
        '([^\pL\pN_])(\d{4}\.\d{6}-\d[^\pL\pN_])', '\1' || chr(1) || '\2', 'g'), chr(1))[2:] AS blocks
    FROM document_texts
), blocks AS (
    SELECT path, generate_subscripts(blocks, 1) AS place, trim(regexp_replace(unnest(blocks), ' +', ' ', 'g')) AS block
    FROM cut
), fields AS (
    SELECT path, place, block[:13] AS lote,
        regexp_extract(block, '[^\pL\pN_](\d{4}\.\d{3}\.\d{8}-\d)(?:[^\pL\pN_]|$)', 1) AS contrato,
        regexp_extract(block, 'R\$ ?([\d.,]+)', 1) AS price,
        trim(regexp_replace(regexp_replace(
            regexp_replace(block[14:], '([^\pL\pN_])\d{4}\.\d{3}\.\d{8}-\d([^\pL\pN_]|$)', '\1 \2'),
            'R\$ *[\d.,]+', ' '), ' +', ' ', 'g')) AS descricao,
        regexp_extract(descricao, '(?i)PESO ?[^:]{0,50} ?LOTE ?: ?([\d.,]+) ?G', 1) AS weight
    FROM blocks
)
SELECT path, place, lote, contrato, descricao,
    try_cast(replace(replace(price, '.', ''), ',', '.') AS DOUBLE) AS valor_minimo,
    try_cast(replace(replace(weight, '.', ''), ',', '.') AS DOUBLE) AS peso_g,
    regexp_matches(price, '^\D+$|,.*,') OR regexp_matches(weight, '^\D+$|,.*,') AS unreadable
FROM fields
WHERE contrato <> '' AND price <> ''
