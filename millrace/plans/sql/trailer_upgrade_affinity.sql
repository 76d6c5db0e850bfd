-- uses: branches
, pairs AS (
  SELECT t.prodid AS trailer_id, u.prodid AS upgrade_id, count(DISTINCT t.central_orderid) AS orders_both
  FROM central_lines t JOIN central_lines u ON t.central_orderid = u.central_orderid
  WHERE t.category = 'Trailers' AND u.category = 'Upgrades'
  GROUP BY ALL
), sold AS (
  SELECT prodid, count(DISTINCT central_orderid) AS n FROM central_lines GROUP BY prodid
)
SELECT CAST(trailer_id AS INTEGER) AS trailer_id, CAST(upgrade_id AS INTEGER) AS upgrade_id, orders_both,
  t.n AS trailer_orders, u.n AS upgrade_orders, orders_both / t.n AS share,
  orders_both / t.n / (u.n / (SELECT count(DISTINCT central_orderid) FROM central_lines)) AS lift
FROM pairs JOIN sold t ON t.prodid = trailer_id JOIN sold u ON u.prodid = upgrade_id
