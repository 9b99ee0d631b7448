"""Brute-force DuckDB reference queries for the exact analyses. Only suitable for small tables."""

from salesatlas.geography.sql import CATALOG
from salesatlas.warehouse.sql import SALES_CTES

_DISTANCE_KM = """2 * 6371 * asin(sqrt(
        pow(sin(radians(b.latitud - a.latitud) / 2), 2)
        + cos(radians(a.latitud)) * cos(radians(b.latitud))
          * pow(sin(radians(b.longitud - a.longitud) / 2), 2)
    ))"""
_VALID_COORDINATES = "abs(latitud) <= 90 AND abs(longitud) <= 180"

_CITY_SALES = f"""{SALES_CTES},
city_sales AS (
    SELECT ciudadid, latitud, longitud, coalesce(sum(net), 0) AS amount
    FROM ciudad LEFT JOIN sales USING (ciudadid)
    GROUP BY ALL
),
located AS (FROM city_sales WHERE {_VALID_COORDINATES})"""

SALES_WITHIN_25_KM = f"""
WITH {_CITY_SALES}
SELECT a.ciudadid, count(*) AS nearby_cities, a.amount AS own_amount, sum(b.amount) AS nearby_amount
FROM located a JOIN located b ON {_DISTANCE_KM} <= 25
GROUP BY ALL
"""

MARKET_AREAS = f"""
WITH RECURSIVE {_CITY_SALES},
neighbours AS MATERIALIZED (
    SELECT a.ciudadid, b.ciudadid AS neighbour FROM located a JOIN located b ON {_DISTANCE_KM} <= 8
),
reached(origin, ciudadid) AS (
    SELECT ciudadid, ciudadid FROM ciudad
    UNION
    SELECT origin, neighbour FROM reached JOIN neighbours USING (ciudadid) WHERE origin < neighbour
),
members AS (SELECT ciudadid, min(origin) AS area_id FROM reached GROUP BY ALL)
SELECT ciudadid, area_id, count(*) OVER area AS area_cities, sum(amount) OVER area AS area_amount
FROM members JOIN city_sales USING (ciudadid)
WINDOW area AS (PARTITION BY area_id)
"""

NEAREST_CITIES = f"""
WITH {CATALOG},
distances AS (
    SELECT line_no, ciudadid, {_DISTANCE_KM} AS km
    FROM (FROM places WHERE {_VALID_COORDINATES}) a, (FROM ciudad WHERE {_VALID_COORDINATES}) b
)
SELECT line_no, arg_min(ciudadid, (round(km, 8), ciudadid)) AS ciudadid,
       CAST(floor(min(km) * 1000 + 0.5) AS BIGINT) AS distance_m
FROM distances
GROUP BY line_no
"""

DUPLICATE_GROUPS = """
WITH RECURSIVE contacts AS (
    SELECT clienteid, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM clientes
    WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT clienteid, 'phone', trim(telefono, ' ') FROM clientes
    WHERE trim(trim(telefono, ' '), '0') <> ''
),
links AS MATERIALIZED (
    SELECT a.clienteid, b.clienteid AS other FROM contacts a JOIN contacts b USING (kind, contact)
),
reached(origin, clienteid) AS (
    SELECT clienteid, clienteid FROM clientes
    UNION
    SELECT origin, other FROM reached JOIN links USING (clienteid) WHERE origin < other
),
members AS (SELECT clienteid, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT clienteid, group_id, count(*) OVER person AS group_size,
       count(DISTINCT ciudadid) OVER person AS city_count
FROM members JOIN clientes USING (clienteid)
WINDOW person AS (PARTITION BY group_id)
"""

_ITEMS = (
    "items AS MATERIALIZED (SELECT DISTINCT ordenid, productoid FROM detalle_ordenes)"
)
_BASKET_COUNT = "(SELECT count(DISTINCT ordenid) FROM items)"

TOP_COPURCHASES = f"""
WITH {_ITEMS},
counted AS (SELECT *, count(*) OVER (PARTITION BY productoid) AS baskets FROM items),
pairs AS (
    SELECT a.productoid, b.productoid AS companion_id, count(*) AS shared_orders,
           a.baskets * b.baskets AS chance
    FROM counted a JOIN counted b ON a.ordenid = b.ordenid AND a.productoid <> b.productoid
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT productoid,
       CAST(row_number() OVER (
           PARTITION BY productoid ORDER BY shared_orders DESC, companion_id
       ) AS INT) AS rank_no,
       companion_id, shared_orders, shared_orders * {_BASKET_COUNT} / chance AS lift
FROM pairs
QUALIFY rank_no <= 5
"""

_IS_FREQUENT = f"order_count >= 10 AND order_count * 1000 >= {_BASKET_COUNT}"

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_ITEMS},
held(ordenid, products, order_count) AS (
    SELECT * FROM (
        SELECT ordenid, [productoid], count(*) OVER (PARTITION BY productoid) AS order_count
        FROM items
    )
    WHERE {_IS_FREQUENT}
    UNION ALL
    SELECT * FROM (
        SELECT ordenid, list_append(products, productoid),
               count(*) OVER (PARTITION BY products, productoid) AS order_count
        FROM held JOIN items USING (ordenid)
        WHERE productoid > products[-1]
    )
    WHERE {_IS_FREQUENT}
)
SELECT DISTINCT products, CAST(len(products) AS INT) AS set_size, order_count,
       order_count / {_BASKET_COUNT} AS support
FROM held
WHERE len(products) >= 2
"""
