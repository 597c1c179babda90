WITH bids AS (
    SELECT *, nullif(regexp_extract(source_file_resultado, '\d{20,}'), '')[:-15] AS auction,
        upper(cpf_cnpj_mascarado) AS buyer
    FROM winning_bids
), tested AS (
    SELECT row_no, auction IS NULL AS no_file_id, buyer IS NULL AS no_buyer,
        coalesce(valor_minimo, 0) = 0 AS no_reserve,
        lance < valor_minimo AS under_reserve, abs(tarifa - 0.06e0 * lance) > 0.0101 AS wrong_fee,
        abs(total - (lance + tarifa)) > 0.0101 AS wrong_total,
        NOT no_file_id AND row_number() OVER (PARTITION BY auction, lote, buyer, lance ORDER BY row_no) > 1 AS repeated,
        NOT no_file_id AND count(DISTINCT buyer) OVER (PARTITION BY auction, lote) > 1 AS contested
    FROM bids
)
SELECT row_no, fault FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (row_no)) INTO NAME fault VALUE found) WHERE found
