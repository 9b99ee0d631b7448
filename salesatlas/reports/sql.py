"""DuckDB reference queries that define the expected output of the reports."""

from salesatlas.warehouse.sql import (
    ACCUMULATED_FACTS,
    BEFORE_AND_AFTER_CTES,
    SALES_CTES,
)


def best_sellers_sql(sales_table: str, category_column: str = "categoria") -> str:
    """Build a best sellers subquery over `sales_table`, using `category_column` as the category."""
    return f"""(
    SELECT * FROM (
        SELECT fecha, {category_column} AS categoria, provincia, ciudad, descripcion AS producto,
               CAST(sum(cantidad) AS BIGINT) AS total_vendido
        FROM {sales_table}
        GROUP BY ALL
    )
    QUALIFY row_number() OVER (
        PARTITION BY fecha, categoria, provincia, ciudad
        ORDER BY total_vendido DESC NULLS LAST, producto NULLS LAST
    ) = 1
)"""


def _best_seller_lookup_sql(sales_table: str) -> str:
    """Build a subquery returning the best seller for each default (day, category, city) lookup."""
    return f"""(
    SELECT call_no, if(fecha IS NULL, 'N/A', w.producto) AS producto,
           if(fecha IS NULL, 0, w.total_vendido) AS total_vendido
    FROM (
        VALUES (1, DATE '2024-09-06', 'papelería', 'puerto almirén'),
               (2, DATE '2023-09-08', 'despensa', 'desconocida'),
               (3, DATE '2024-05-01', 'papelería', 'puerto almirén')
    ) calls(call_no, asked_day, asked_category, asked_city)
    LEFT JOIN {best_sellers_sql(sales_table)} w
      ON fecha = asked_day AND lower(categoria) = asked_category AND lower(ciudad) = asked_city
    QUALIFY row_number() OVER (
        PARTITION BY call_no ORDER BY w.total_vendido DESC NULLS LAST, w.producto NULLS LAST
    ) = 1
)"""


BEST_SELLERS = f"""
WITH {SALES_CTES}
SELECT fecha, CAST(year(fecha) AS INT) AS anio, CAST(month(fecha) AS INT) AS mes,
       categoria, provincia, ciudad, producto, total_vendido
FROM {best_sellers_sql("sales", "spelling")}
"""

CHANGED_BEST_SELLERS = f"""
WITH {BEFORE_AND_AFTER_CTES},
states AS (
    SELECT *, false AS is_later FROM {best_sellers_sql("sales")}
    UNION ALL
    SELECT *, true FROM {best_sellers_sql("later_sales")}
)
SELECT fecha, categoria, provincia, ciudad,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_later) THEN 'added'
            ELSE 'removed' END AS outcome,
       max(producto) FILTER (NOT is_later) AS old_producto,
       max(total_vendido) FILTER (NOT is_later) AS old_total,
       max(producto) FILTER (is_later) AS new_producto,
       max(total_vendido) FILTER (is_later) AS new_total
FROM states
GROUP BY fecha, categoria, provincia, ciudad
HAVING count(*) = 1
    OR old_producto IS DISTINCT FROM new_producto OR old_total IS DISTINCT FROM new_total
"""

BEST_SELLER_ON_DAY = f"WITH {SALES_CTES} FROM {_best_seller_lookup_sql('sales')}"

REPORTS_AFTER_RELOAD = f"""
WITH {BEFORE_AND_AFTER_CTES},
stored AS (
    SELECT fecha, f.categoria, p.descripcion, cantidadvendida AS cantidad, montototal,
           if(ciudadid IS NULL, 'DESCONOCIDA', nullif(trim(c.provincia, ' '), '')) AS provincia,
           if(ciudadid IS NULL, 'DESCONOCIDA', c.nombre) AS ciudad
    FROM ({ACCUMULATED_FACTS}) f
    JOIN later_productos p USING (productoid)
    LEFT JOIN later_ciudad c USING (ciudadid)
)
SELECT 'view' AS report, CAST(NULL AS INT) AS call_no, * FROM {best_sellers_sql("stored")}
UNION ALL BY NAME
SELECT 'province' AS report, provincia, sum(montototal) AS total_ventas
FROM stored GROUP BY provincia
UNION ALL BY NAME
SELECT 'lookup' AS report, * FROM {_best_seller_lookup_sql("stored")}
"""

BEST_SELLER_STREAKS = f"""
WITH {SALES_CTES},
anchored AS (
    SELECT *, fecha - CAST(row_number() OVER (
        PARTITION BY categoria, provincia, ciudad, producto ORDER BY fecha
    ) AS INT) AS anchor
    FROM {best_sellers_sql("sales")}
)
SELECT categoria, provincia, ciudad, min(fecha) AS first_day, max(fecha) AS last_day,
       CAST(count(*) AS INT) AS day_count, producto, CAST(sum(total_vendido) AS BIGINT) AS units
FROM anchored
GROUP BY categoria, provincia, ciudad, producto, anchor
HAVING count(*) >= 2
"""

UNITS_BY_PRODUCT = """
SELECT productoid, descripcion, CAST(sum(cantidad) AS BIGINT) AS total_vendido
FROM productos JOIN detalle_ordenes USING (productoid)
GROUP BY ALL
"""

TOP_PRODUCTS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_vendido DESC NULLS LAST, productoid) AS INT)
           AS rank_no, *
FROM ({UNITS_BY_PRODUCT})
QUALIFY rank_no <= 10
"""

BEST_SELLER_OVERALL = f"""
WITH best AS (SELECT * EXCLUDE (rank_no) FROM ({TOP_PRODUCTS}) WHERE rank_no = 1)
FROM best UNION ALL SELECT NULL, 'SIN DATOS', 0 WHERE NOT EXISTS (FROM best)
"""

BEST_SELLER_EVERY_CITY = """
SELECT * FROM (
    SELECT lower(c.nombre) AS ciudad, productoid, descripcion,
           CAST(sum(cantidad) AS BIGINT) AS total_vendido
    FROM detalle_ordenes
    JOIN productos USING (productoid)
    JOIN ordenes USING (ordenid)
    JOIN clientes USING (clienteid)
    JOIN ciudad c USING (ciudadid)
    GROUP BY ALL
)
QUALIFY row_number() OVER (
    PARTITION BY ciudad ORDER BY total_vendido DESC NULLS LAST, productoid
) = 1
"""

BEST_SELLER_IN_CITY = f"""
SELECT city_asked, productoid, if(productoid IS NULL, 'NO HAY VENTAS', descripcion) AS descripcion,
       if(productoid IS NULL, 0, total_vendido) AS total_vendido
FROM (VALUES ('puerto almirén'), ('Ciudad Ausente')) calls(city_asked)
LEFT JOIN ({BEST_SELLER_EVERY_CITY}) ON ciudad = lower(city_asked)
"""

JANUARY_RANKING = f"""
WITH {SALES_CTES}
SELECT descripcion AS producto, CAST(sum(cantidad) AS BIGINT) AS total_vendido,
       row_number() OVER (ORDER BY sum(cantidad) DESC NULLS LAST, descripcion NULLS LAST) AS rank_no
FROM sales
WHERE month(fecha) = 1
GROUP BY descripcion
"""

ABC_CLASSES = f"""
WITH {SALES_CTES},
amounts AS (
    SELECT productoid, coalesce(sum(net), 0) AS amount
    FROM productos LEFT JOIN sales USING (productoid)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER ranking AS rank_no, sum(amount) OVER ranking AS running_amount,
           sum(greatest(amount, 0)) OVER () AS total
    FROM amounts
    WINDOW ranking AS (ORDER BY amount DESC, productoid)
)
SELECT * EXCLUDE (total),
       CASE WHEN amount <= 0 THEN 'N'
            WHEN (running_amount - amount) * 100 < total * 80 THEN 'A'
            WHEN (running_amount - amount) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""

PRICE_PERIODS = f"""
WITH {SALES_CTES},
daily AS (
    SELECT productoid, fecha, preciounit AS price
    FROM sales
    WHERE preciounit IS NOT NULL
    GROUP BY productoid, fecha, preciounit
    QUALIFY row_number() OVER (
        PARTITION BY productoid, fecha ORDER BY count(*) DESC, preciounit DESC
    ) = 1
),
anchored AS (
    SELECT *, row_number() OVER (PARTITION BY productoid ORDER BY fecha)
            - row_number() OVER (PARTITION BY productoid, price ORDER BY fecha) AS anchor
    FROM daily
)
SELECT productoid, min(fecha) AS first_day, max(fecha) AS last_day, price,
       CAST(count(*) AS INT) AS selling_days,
       coalesce(price = preciounit, false) AS is_catalog_price
FROM anchored JOIN productos USING (productoid)
GROUP BY productoid, price, preciounit, anchor
"""

CUSTOMERS_WITH_CITY = """
SELECT clienteid, k.nombre, c.nombre AS ciudad FROM clientes k JOIN ciudad c USING (ciudadid)
"""

CUSTOMERS_WITHOUT_CITY = """
SELECT clienteid, concat(nombre, ' ', apellido) AS full_name, count(ordenid) AS order_count
FROM clientes LEFT JOIN ordenes USING (clienteid)
WHERE ciudadid IS NULL
GROUP BY ALL
"""

CUSTOMERS_PER_CITY = (
    f"SELECT ciudad, count(*) AS total FROM ({CUSTOMERS_WITH_CITY}) GROUP BY ALL"
)

CITY_WITH_MOST_CUSTOMERS = f"""
WITH best AS ({CUSTOMERS_PER_CITY} ORDER BY total DESC, ciudad LIMIT 1)
FROM best UNION ALL SELECT 'N/A', 0 WHERE NOT EXISTS (FROM best)
"""

CUSTOMER_COHORTS = """
WITH months AS (
    SELECT clienteid, CAST(date_trunc('month', fechaorden) AS DATE) AS order_month,
           min(order_month) OVER (PARTITION BY clienteid) AS cohort
    FROM ordenes
    WHERE fechaorden IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT clienteid) AS cohort_size FROM months GROUP BY ALL)
SELECT cohort, CAST(date_diff('month', cohort, order_month) AS INT) AS months_after, cohort_size,
       count(DISTINCT clienteid) AS active_customers, count(*) AS order_count,
       count(DISTINCT clienteid) / cohort_size AS retention
FROM months JOIN sizes USING (cohort)
GROUP BY cohort, order_month, cohort_size
"""

SALES_BY_PROVINCE = f"""
WITH {SALES_CTES}
SELECT provincia, sum(net) AS total_ventas,
       CAST(row_number() OVER (ORDER BY sum(net) DESC NULLS LAST, provincia NULLS LAST) AS INT)
           AS rank_no
FROM sales
GROUP BY provincia
"""

TOP_REVENUE_BY_PROVINCE_QUARTER = f"""
WITH {SALES_CTES},
totals AS (
    SELECT provincia, CAST(year(fecha) AS INT) AS anio, CAST(quarter(fecha) AS INT) AS trimestre,
           productoid, descripcion, sum(net) AS amount
    FROM sales
    GROUP BY ALL
)
SELECT provincia, anio, trimestre,
       CAST(row_number() OVER (
           PARTITION BY provincia, anio, trimestre ORDER BY amount DESC NULLS LAST, productoid
       ) AS INT) AS rank_no,
       productoid, descripcion, amount
FROM totals
QUALIFY rank_no <= 3
"""

_TOTALS = """count(DISTINCT ordenid) AS order_count, CAST(sum(cantidad) AS BIGINT) AS units,
       sum(net) AS amount"""

GEOGRAPHY_ROLLUP = f"""
WITH {SALES_CTES}
SELECT CASE grouping(provincia, ciudad) WHEN 0 THEN 'city' WHEN 1 THEN 'province'
            ELSE 'country' END AS nivel,
       anio, provincia, ciudad, {_TOTALS}
FROM (SELECT *, CAST(year(fecha) AS INT) AS anio FROM sales)
GROUP BY anio, ROLLUP (provincia, ciudad)
"""

CALENDAR_CATEGORY_CUBE = f"""
WITH {SALES_CTES}
SELECT anio, trimestre, diasemana, categoria, {_TOTALS}
FROM (
    SELECT *, CAST(year(fecha) AS INT) AS anio, CAST(quarter(fecha) AS INT) AS trimestre,
           dayname(fecha) AS diasemana
    FROM sales
)
GROUP BY CUBE (anio, trimestre, diasemana, categoria)
HAVING count(*) > 0
"""

MONTHLY_CATEGORY_GROWTH = f"""
WITH {SALES_CTES},
monthly AS (
    SELECT categoria, year(fecha) * 12 + month(fecha) - 1 AS month_no, sum(net) AS net
    FROM sales
    GROUP BY ALL
),
calendar AS (
    SELECT categoria,
           unnest((SELECT generate_series(min(month_no), max(month_no)) FROM monthly)) AS month_no
    FROM (SELECT DISTINCT categoria FROM monthly)
),
filled AS (
    SELECT categoria, CAST(month_no // 12 AS INT) AS anio, CAST(month_no % 12 + 1 AS INT) AS mes,
           coalesce(net, 0) AS amount
    FROM calendar LEFT JOIN monthly USING (categoria, month_no)
),
compared AS (
    SELECT *, lag(amount) OVER history AS month_before, lag(amount, 12) OVER history AS year_before,
           sum(amount) OVER (PARTITION BY categoria, anio ORDER BY mes) AS year_to_date
    FROM filled
    WINDOW history AS (PARTITION BY categoria ORDER BY anio, mes)
)
SELECT *, if(year_before > 0, CAST(amount - year_before AS DOUBLE) / year_before, NULL) AS growth
FROM compared
"""

DISCOUNT_COST_BY_EMPLOYEE = f"""
WITH {SALES_CTES}
SELECT empleadoid, CAST(year(fecha) AS INT) AS anio, count(DISTINCT ordenid) AS order_count,
       count(DISTINCT ordenid) FILTER (descuento > 0) AS discounted_orders,
       CAST(sum(gross) AS DECIMAL(38, 6)) AS gross, sum(net) AS net,
       CAST(sum(gross) - sum(net) AS DECIMAL(38, 6)) AS discount_cost
FROM sales
GROUP BY ALL
"""
