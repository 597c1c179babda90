-- uses: rejected_reports
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY page, place))::INT AS seq, page,
    cpf_cnpj_mascarado, lote, amounts[1] AS lance, amounts[2] AS tarifa, amounts[3] AS total
FROM report_bids ANTI JOIN rejected_reports USING (path)
