-- uses: issued_bids
SELECT buyer, count(*) AS wins, sum(lance) AS lance_total, max(lance) AS max_lance, count(DISTINCT auction) AS auctions
FROM (SELECT DISTINCT auction, lote, upper(cpf_cnpj_mascarado) AS buyer, lance FROM issued_bids)
WHERE buyer IS NOT NULL
GROUP BY buyer
