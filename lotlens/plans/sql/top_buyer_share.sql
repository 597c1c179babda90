-- uses: buyer_concentration
SELECT count(*) AS top_buyers, max(cumulative_share) AS top_share, max(lotes) FILTER (buyer_rank = 1) AS first_lots,
    max(lotes) FILTER (buyer_rank = 2) AS second_lots, max(lotes) FILTER (buyer_rank = 3) AS third_lots
FROM buyer_concentration
WHERE buyer_rank <= 6
HAVING count(*) >= 3
