-- uses: buyer_summary
SELECT sort_by, (row_number() OVER (PARTITION BY sort_by ORDER BY measure DESC, lotes DESC, cpf_cnpj_mascarado))::INT
    AS buyer_rank,
    cpf_cnpj_mascarado, if('/' IN cpf_cnpj_mascarado, 'CNPJ', 'CPF') AS buyer_kind,
    lotes, lance_total, premium_medio, ratio_medio, share
FROM (SELECT *, unnest(['lance_total', 'lotes', 'premium_medio', 'ratio_medio', 'share']) AS sort_by,
          unnest([round(lance_total, 2), lotes, round(premium_medio, 9), round(ratio_medio, 9), round(lance_total, 2)])
              AS measure
      FROM buyer_summary)
QUALIFY buyer_rank <= 15
