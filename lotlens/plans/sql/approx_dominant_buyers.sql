SELECT cpf_cnpj_mascarado, count(*) AS estimated_lots, (sum(count(*)) OVER ())::BIGINT AS bid_rows
FROM winning_bids
WHERE cpf_cnpj_mascarado IS NOT NULL
GROUP BY cpf_cnpj_mascarado
QUALIFY estimated_lots * 100 >= bid_rows
