-- uses: buyer_summary
SELECT row_number() OVER ranking AS buyer_rank, * EXCLUDE (premium_medio, ratio_medio),
    sum(share) OVER ranking AS cumulative_share
FROM buyer_summary
WINDOW ranking AS (ORDER BY round(lance_total, 2) DESC, lotes DESC, cpf_cnpj_mascarado)
