-- uses: listed_lots
WITH tested AS (
    SELECT row_no, listing_row_no, lote,
        regexp_matches(searched, 'MOEDA|BARRA') AND NOT contains(searched, 'PRATA') AS bullion,
        'OURO BRANCO' IN searched AND 'DIAMANTE' IN searched AS white_gold,
        regexp_matches(searched, '100%|PRAÇA') AS literal,
        NOT regexp_matches(searched, 'OURO|PÉROLA') AS no_gold
    FROM listed_lots
)
SELECT search_name, row_no, listing_row_no, lote
FROM tested UNPIVOT (met FOR search_name IN (bullion, white_gold, literal, no_gold))
WHERE met
