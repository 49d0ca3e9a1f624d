SELECT ticker,
       row_number() OVER (PARTITION BY ticker ORDER BY round(return_corr, 9) DESC, peer)::INT
           AS peer_rank,
       peer, common_days, return_corr
FROM comparable
QUALIFY peer_rank <= 5
