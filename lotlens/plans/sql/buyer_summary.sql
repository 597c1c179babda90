SELECT cpf_cnpj_mascarado, count(*) AS lotes, sum(lance) AS lance_total, sum(total) AS total_com_tarifa,
    avg(lance) AS lance_medio, avg(lance / nullif(valor_minimo, 0) - 1) AS premium_medio,
    avg(lance / nullif(valor_minimo, 0)) AS ratio_medio,
        coalesce(sum(lance) / nullif(sum(sum(lance)) OVER (), 0), 0) AS share
FROM winning_bids
GROUP BY cpf_cnpj_mascarado
