WITH RECURSIVE
links AS (SELECT ticker, peer FROM comparable WHERE return_corr >= 0.8),
reached AS (
    SELECT ticker, ticker AS member FROM versions
    UNION
    SELECT r.ticker, l.peer FROM reached r JOIN links l ON l.ticker = r.member
)
SELECT ticker, min(member) AS cluster_label, count(*) AS cluster_size,
       (SELECT count(*) FROM links l WHERE l.ticker = r.ticker) AS link_count
FROM reached r
GROUP BY ticker
