-- uses: build_lances
WITH favourites AS (
    SELECT buyer, facet, array_to_string(list(label ORDER BY wins DESC, label)[:3], ', ') AS labels
    FROM (SELECT cpf_cnpj_mascarado AS buyer, facet, label, count(*) AS wins
          FROM build_lances UNPIVOT (label FOR facet IN (item_type, material, gold_purity))
          GROUP BY ALL)
    GROUP BY ALL
), habits AS (
    SELECT buyer, map(list(facet), list(labels)) AS favourite FROM favourites GROUP BY buyer
)
SELECT cpf_cnpj_mascarado, count(*) AS lotes, sum(lance) AS lance_total, sum(total) AS total_com_tarifa,
    avg(lance) AS lance_medio, avg(premium_vs_minimo) AS premium_medio, avg(ratio) AS ratio_medio,
    median(total_por_g) AS total_por_g_mediano,
        left(coalesce(string_agg(DISTINCT uf, ', ' ORDER BY uf), ''), 100) AS estados,
    any_value(favourite['item_type']) AS tipos, any_value(favourite['material']) AS materiais,
    any_value(favourite['gold_purity']) AS teores, min(auction_date) AS primeira_data, max(auction_date) AS ultima_data,
    coalesce(sum(lance) / nullif(sum(sum(lance)) OVER (), 0), 0) AS share
FROM build_lances JOIN habits ON buyer IS NOT DISTINCT FROM cpf_cnpj_mascarado
GROUP BY cpf_cnpj_mascarado
