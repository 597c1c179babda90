-- uses: issued_lots
WITH lots AS (
    FROM issued_lots QUALIFY row_number() OVER (PARTITION BY file_id, lote ORDER BY row_no DESC) = 1
), updates AS (
    SELECT auction, issued, lag(issued) OVER (PARTITION BY auction ORDER BY issued) AS replaced
    FROM (SELECT DISTINCT auction, issued FROM lots)
    QUALIFY replaced IS NOT NULL
), older AS (
    SELECT l.* REPLACE (u.issued AS issued) FROM lots l JOIN updates u ON u.auction = l.auction
        AND u.replaced = l.issued
)
SELECT auction, issued, lote,
    CASE WHEN o.row_no IS NULL THEN 'added' WHEN n.row_no IS NULL THEN 'omitted' ELSE 'changed' END AS change_kind,
    o.contrato AS old_contrato, n.contrato AS new_contrato, o.valor_minimo AS old_valor_minimo,
    n.valor_minimo AS new_valor_minimo, o.peso_g AS old_peso_g, n.peso_g AS new_peso_g
FROM older o FULL JOIN (FROM lots SEMI JOIN updates USING (auction, issued)) n USING (auction, issued, lote)
WHERE change_kind <> 'changed' OR o.contrato IS DISTINCT FROM n.contrato
    OR o.valor_minimo IS DISTINCT FROM n.valor_minimo OR o.peso_g IS DISTINCT FROM n.peso_g
