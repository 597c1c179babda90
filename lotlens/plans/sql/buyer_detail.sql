-- uses: build_lances, buyer_concentration
SELECT (row_number() OVER (ORDER BY lance DESC, row_no))::INT AS bid_rank, row_no, cpf_cnpj_mascarado, uf, cidade,
    auction_date, lote, contrato, item_type, material, gold_purity, lance, total, premium_vs_minimo, total_por_g,
        descricao
FROM build_lances
WHERE cpf_cnpj_mascarado = (
    SELECT cpf_cnpj_mascarado FROM buyer_concentration WHERE cpf_cnpj_mascarado IS NOT NULL ORDER BY buyer_rank LIMIT 1)
QUALIFY bid_rank <= 1000
