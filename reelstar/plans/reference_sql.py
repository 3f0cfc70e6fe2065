"""Reference SQL of the queries, for DuckDB over the source tables as views.

Each statement restates one query's result in plain SQL, in the most direct
form (join first, group after, global row_number for keys), independent of
how the Spark plans compute it. Tests run both and compare. Queries whose
result is approximate, or has keys whose values are left open, have none.
The views are the eleven source tables and the two arrival logs under their own names.
"""

from __future__ import annotations

from reelstar.functions import WHITESPACE

_WS = WHITESPACE.replace("'", "''")

# The star, built from the sources, as common table expressions.
STAR_CTES = f"""
WITH cur AS (
    SELECT rental_id, rental_date, inventory_id, customer_id, return_date, last_update
    FROM rental
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
),
ext AS (
    SELECT p.payment_id, c.rental_id, c.rental_date, c.customer_id, c.inventory_id,
           i.film_id, i.store_id, CAST(p.amount AS DECIMAL(12,2)) AS amount
    FROM payment p
    JOIN cur c ON p.rental_id = c.rental_id
    JOIN inventory i ON c.inventory_id = i.inventory_id
),
dim_date AS (
    SELECT CAST(row_number() OVER (ORDER BY d ASC NULLS LAST) AS BIGINT) AS date_key,
           d AS full_date,
           CAST(month(d) AS INTEGER) AS rental_month,
           CAST(weekofyear(d) AS INTEGER) AS rental_week
    FROM (SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM rental)
),
kept AS (
    SELECT e.*, dd.date_key
    FROM ext e JOIN dim_date dd ON CAST(e.rental_date AS DATE) = dd.full_date
    WHERE e.customer_id IS NOT NULL AND e.film_id IS NOT NULL
      AND e.store_id IS NOT NULL AND e.rental_date IS NOT NULL
),
fact AS (
    SELECT CAST(row_number() OVER (ORDER BY rental_id, amount ASC NULLS FIRST) AS BIGINT)
               AS rental_key,
           customer_id AS customer_key, film_id AS film_key, store_id AS store_key,
           date_key, amount
    FROM kept
),
geo AS (
    SELECT a.address_id, a.address, a.district, a.city_id, ci.city, ci.country_id, co.country
    FROM address a
    JOIN city ci ON a.city_id = ci.city_id
    JOIN country co ON ci.country_id = co.country_id
),
dim_store AS (
    SELECT s.store_id AS store_key, g.address, g.city, g.district AS state, g.country
    FROM store s JOIN geo g ON s.address_id = g.address_id
),
dim_client AS (
    SELECT r.customer_id AS customer_key, r.store_id,
           r.first_name || ' ' || r.last_name AS full_name,
           lower(trim(r.email, '{_WS}')) AS email,
           g.city, g.district AS state, g.country
    FROM renter r JOIN geo g ON r.address_id = g.address_id
),
dim_film AS (
    SELECT f.film_id AS film_key, f.title, f.description, f.length, c.name AS category
    FROM film_category fc
    JOIN film f ON fc.film_id = f.film_id
    JOIN category c ON fc.category_id = c.category_id
),
rbs AS (
    SELECT ds.store_key, ds.city, ds.state, ds.country,
           CAST(sum(f.amount) AS DECIMAL(22,2)) AS store_revenue,
           CAST(count(*) AS BIGINT) AS store_rentals
    FROM fact f JOIN dim_store ds ON f.store_key = ds.store_key
    GROUP BY ds.store_key, ds.city, ds.state, ds.country
),
rbf AS (
    SELECT df.film_key, df.title, df.category, df.length,
           CAST(sum(f.amount) AS DECIMAL(22,2)) AS film_revenue,
           CAST(count(*) AS BIGINT) AS rental_count
    FROM fact f JOIN dim_film df ON f.film_key = df.film_key
    GROUP BY df.film_key, df.title, df.category, df.length
),
top20 AS (
    SELECT *, row_number() OVER (ORDER BY film_revenue DESC NULLS LAST, film_key, category) AS rk
    FROM rbf
    QUALIFY rk <= 20
),
cust AS (
    SELECT dc.city, dc.state, dc.country,
           CAST(count(DISTINCT dc.customer_key) AS BIGINT) AS customer_count,
           CAST(sum(f.amount) AS DECIMAL(22,2)) AS customer_revenue,
           CAST(sum(f.amount) AS DOUBLE) / nullif(count(f.amount), 0) AS avg_customer_value
    FROM fact f JOIN dim_client dc ON f.customer_key = dc.customer_key
    GROUP BY dc.city, dc.state, dc.country
),
cat AS (
    SELECT df.category,
           CAST(count(*) AS BIGINT) AS rental_count,
           CAST(sum(f.amount) AS DECIMAL(22,2)) AS category_revenue,
           CAST(sum(f.amount) AS DOUBLE) / nullif(count(f.amount), 0) AS avg_rental_price
    FROM fact f JOIN dim_film df ON f.film_key = df.film_key
    GROUP BY df.category
),
daily AS (
    SELECT dd.rental_month, dd.full_date,
           CAST(sum(f.amount) AS DECIMAL(22,2)) AS monthly_revenue,
           CAST(count(*) AS BIGINT) AS monthly_rentals
    FROM fact f JOIN dim_date dd ON f.date_key = dd.date_key
    GROUP BY dd.rental_month, dd.full_date
),
kpi AS (
    SELECT CAST(count(*) AS BIGINT) AS total_rentals,
           CAST(sum(amount) AS DECIMAL(22,2)) AS total_revenue,
           CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0) AS avg_rental_amount,
           CAST(count(DISTINCT customer_key) AS BIGINT) AS unique_customers,
           CAST(count(DISTINCT film_key) AS BIGINT) AS unique_films,
           CAST(count(DISTINCT store_key) AS BIGINT) AS unique_stores
    FROM fact
),
pk_problems AS (
    SELECT t AS table_name, k AS key_value,
           CASE WHEN k IS NULL THEN 'null' ELSE 'repeated' END AS problem,
           CAST(count(*) AS BIGINT) AS rows
    FROM (
        SELECT 'dim_date' AS t, date_key AS k FROM dim_date
        UNION ALL SELECT 'dim_film', film_key FROM dim_film
        UNION ALL SELECT 'dim_store', store_key FROM dim_store
        UNION ALL SELECT 'dim_client', customer_key FROM dim_client
        UNION ALL SELECT 'fact_rental', rental_key FROM fact
    )
    GROUP BY t, k
    HAVING k IS NULL OR count(*) > 1
),
null_problems AS (
    SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows FROM (
        SELECT 'dim_date' AS table_name, 'full_date' AS column_name,
               count(*) FILTER (WHERE full_date IS NULL) AS null_rows FROM dim_date
        UNION ALL SELECT 'dim_date', 'rental_month',
               count(*) FILTER (WHERE rental_month IS NULL) FROM dim_date
        UNION ALL SELECT 'dim_date', 'rental_week',
               count(*) FILTER (WHERE rental_week IS NULL) FROM dim_date
        UNION ALL SELECT 'dim_store', 'address', count(*) FILTER (WHERE address IS NULL) FROM dim_store
        UNION ALL SELECT 'dim_store', 'city', count(*) FILTER (WHERE city IS NULL) FROM dim_store
        UNION ALL SELECT 'dim_store', 'state', count(*) FILTER (WHERE state IS NULL) FROM dim_store
        UNION ALL SELECT 'dim_store', 'country', count(*) FILTER (WHERE country IS NULL) FROM dim_store
        UNION ALL SELECT 'dim_film', 'title', count(*) FILTER (WHERE title IS NULL) FROM dim_film
        UNION ALL SELECT 'dim_film', 'description',
               count(*) FILTER (WHERE description IS NULL) FROM dim_film
        UNION ALL SELECT 'dim_client', 'email', count(*) FILTER (WHERE email IS NULL) FROM dim_client
        UNION ALL SELECT 'fact_rental', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM fact
    )
    WHERE null_rows > 0
),
fk_problems AS (
    SELECT key_column, key_value, CAST(count(*) AS BIGINT) AS fact_rows FROM (
        SELECT 'customer_key' AS key_column, customer_key AS key_value FROM fact
        WHERE customer_key NOT IN (SELECT customer_key FROM dim_client)
        UNION ALL SELECT 'film_key', film_key FROM fact
        WHERE film_key NOT IN (SELECT film_key FROM dim_film)
        UNION ALL SELECT 'store_key', store_key FROM fact
        WHERE store_key NOT IN (SELECT store_key FROM dim_store)
        UNION ALL SELECT 'date_key', date_key FROM fact
        WHERE date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
    )
    GROUP BY key_column, key_value
),
length_problems AS (
    SELECT table_name, column_name, key_value, CAST(char_length AS INTEGER) AS char_length
    FROM (
        SELECT 'dim_store' AS table_name, 'address' AS column_name, store_key AS key_value,
               length(address) AS char_length, 50 AS max_chars FROM dim_store
        UNION ALL SELECT 'dim_store', 'city', store_key, length(city), 50 FROM dim_store
        UNION ALL SELECT 'dim_store', 'state', store_key, length(state), 50 FROM dim_store
        UNION ALL SELECT 'dim_store', 'country', store_key, length(country), 50 FROM dim_store
        UNION ALL SELECT 'dim_film', 'title', film_key, length(title), 200 FROM dim_film
        UNION ALL SELECT 'dim_film', 'category', film_key, length(category), 50 FROM dim_film
        UNION ALL SELECT 'dim_client', 'full_name', customer_key, length(full_name), 100
        FROM dim_client
        UNION ALL SELECT 'dim_client', 'email', customer_key, length(email), 100 FROM dim_client
        UNION ALL SELECT 'dim_client', 'city', customer_key, length(city), 50 FROM dim_client
        UNION ALL SELECT 'dim_client', 'state', customer_key, length(state), 50 FROM dim_client
        UNION ALL SELECT 'dim_client', 'country', customer_key, length(country), 50 FROM dim_client
    )
    WHERE char_length > max_chars
),
star_ok AS (
    SELECT NOT EXISTS (SELECT 1 FROM pk_problems)
       AND NOT EXISTS (SELECT 1 FROM null_problems)
       AND NOT EXISTS (SELECT 1 FROM fk_problems)
       AND NOT EXISTS (SELECT 1 FROM length_problems) AS loaded
),
built AS (
    SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS built_rows FROM dim_date
    UNION ALL SELECT 'dim_film', count(*) FROM dim_film
    UNION ALL SELECT 'dim_store', count(*) FROM dim_store
    UNION ALL SELECT 'dim_client', count(*) FROM dim_client
    UNION ALL SELECT 'fact_rental', count(*) FROM fact
)
"""

KPIS = STAR_CTES + "SELECT * FROM kpi"

FORMAT_KPIS = STAR_CTES + """
SELECT CASE WHEN total_revenue IS NULL THEN NULL
            ELSE '$' || format('{:,.2f}', CAST(total_revenue AS DOUBLE)) END AS total_revenue,
       format('{:,}', total_rentals) AS total_rentals,
       CASE WHEN avg_rental_amount IS NULL THEN NULL
            ELSE '$' || printf('%.2f', avg_rental_amount) END AS avg_rental_amount,
       format('{:,}', unique_customers) AS unique_customers
FROM kpi
"""

REVENUE_BY_DAY = STAR_CTES + "SELECT * FROM daily ORDER BY full_date"

RENTALS_BY_MONTH = STAR_CTES + """
SELECT rental_month, CAST(sum(monthly_rentals) AS BIGINT) AS monthly_rentals
FROM daily GROUP BY rental_month ORDER BY rental_month
"""

REVENUE_BY_STORE = STAR_CTES + """
SELECT city, state, country, store_revenue, store_rentals
FROM rbs ORDER BY store_revenue DESC NULLS LAST, store_key
"""

REVENUE_BY_FILM = STAR_CTES + """
SELECT title, category, length, film_revenue, rental_count
FROM rbf ORDER BY film_revenue DESC NULLS LAST, film_key, category
"""

TOP20_FILMS = STAR_CTES + """
SELECT title, category, length, film_revenue, rental_count FROM top20 ORDER BY rk
"""

FILMS_IN_CATEGORY = TOP20_FILMS

TOP10_FILMS = STAR_CTES + """
SELECT title, category, length, film_revenue, rental_count FROM top20 WHERE rk <= 10 ORDER BY rk
"""

TOP_FILM_REVENUE_BY_TITLE = STAR_CTES + """
SELECT title, CAST(sum(film_revenue) AS DECIMAL(22,2)) AS film_revenue
FROM top20 WHERE rk <= 10 GROUP BY title
"""

CUSTOMER_ANALYSIS = STAR_CTES + """
SELECT * FROM cust ORDER BY customer_revenue DESC NULLS LAST, city NULLS FIRST, state NULLS FIRST,
         country NULLS FIRST
"""

CUSTOMERS_IN_COUNTRY = CUSTOMER_ANALYSIS

TOP10_CUSTOMER_CITIES = STAR_CTES + """
SELECT * FROM cust ORDER BY customer_revenue DESC NULLS LAST, city NULLS FIRST, state NULLS FIRST,
         country NULLS FIRST LIMIT 10
"""

CUSTOMER_SEGMENT_POINTS = STAR_CTES + """
SELECT city, customer_count, customer_revenue, avg_customer_value
FROM cust ORDER BY customer_revenue DESC NULLS LAST, city NULLS FIRST, state NULLS FIRST,
         country NULLS FIRST
"""

TOP_CUSTOMER_VALUE_BY_CITY = STAR_CTES + """
SELECT city, sum(avg_customer_value) AS avg_customer_value FROM (
    SELECT * FROM cust ORDER BY customer_revenue DESC NULLS LAST, city NULLS FIRST, state NULLS FIRST,
         country NULLS FIRST LIMIT 10
) GROUP BY city
"""

CATEGORY_PERFORMANCE = STAR_CTES + """
SELECT * FROM cat ORDER BY category_revenue DESC NULLS LAST, category
"""

CATEGORY_SHARE = STAR_CTES + """
SELECT category, category_revenue,
       CAST(category_revenue AS DOUBLE)
           / nullif(CAST(sum(category_revenue) OVER () AS DOUBLE), 0) AS share
FROM cat ORDER BY category_revenue DESC NULLS LAST, category
"""

STORES_IN_COUNTRY = REVENUE_BY_STORE

TOP10_STORES = STAR_CTES + """
SELECT city, state, country, store_revenue, store_rentals
FROM rbs ORDER BY store_revenue DESC NULLS LAST, store_key LIMIT 10
"""

STORE_MAP_POINTS = STAR_CTES + """
SELECT country, city, store_revenue FROM rbs ORDER BY store_revenue DESC NULLS LAST, store_key
"""

TOP_STORE_REVENUE_BY_CITY = STAR_CTES + """
SELECT city, CAST(sum(store_revenue) AS DECIMAL(22,2)) AS store_revenue FROM (
    SELECT * FROM rbs ORDER BY store_revenue DESC NULLS LAST, store_key LIMIT 10
) GROUP BY city
"""

FILTER_VALUES = STAR_CTES + """
SELECT 'category' AS kind, category AS value,
       CAST(row_number() OVER (ORDER BY category_revenue DESC NULLS LAST, category) AS INTEGER)
           AS position
FROM cat
UNION ALL
SELECT 'country', country, CAST(row_number() OVER (ORDER BY first_row) AS INTEGER) FROM (
    SELECT country, min(rn) AS first_row FROM (
        SELECT country,
               row_number() OVER (ORDER BY store_revenue DESC NULLS LAST, store_key) AS rn
        FROM rbs
    ) GROUP BY country
)
ORDER BY kind, position
"""

RECONCILE_REPORT_TOTALS = STAR_CTES + """
SELECT r.report_name, r.report_revenue, k.total_revenue AS kpi_revenue,
       CAST(coalesce(r.report_revenue, 0) - coalesce(k.total_revenue, 0) AS DECIMAL(23,2))
           AS difference
FROM (
    SELECT 'revenue_by_day' AS report_name,
           CAST(sum(monthly_revenue) AS DECIMAL(22,2)) AS report_revenue FROM daily
    UNION ALL SELECT 'revenue_by_store', sum(store_revenue) FROM rbs
    UNION ALL SELECT 'revenue_by_film', sum(film_revenue) FROM rbf
    UNION ALL SELECT 'customer_analysis', sum(customer_revenue) FROM cust
    UNION ALL SELECT 'category_performance', sum(category_revenue) FROM cat
) r, kpi k
"""

FLATTEN_GEOGRAPHY = STAR_CTES + "SELECT * FROM geo"

EXTRACT_PAID_RENTALS = STAR_CTES + """
SELECT rental_id, rental_date, customer_id, inventory_id, film_id, store_id, amount FROM ext
"""

ROW_AUDIT = STAR_CTES + """
SELECT e.n AS rows_extracted, k.n AS rows_kept, e.n - k.n AS rows_dropped
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM ext) e,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM kept) k
"""

DROPPED_FACT_ROWS = STAR_CTES + """
SELECT p.payment_id, p.rental_id,
       CASE WHEN c.rental_id IS NULL THEN 'no_rental'
            WHEN i.inventory_id IS NULL THEN 'no_copy'
            ELSE 'missing_key' END AS reason
FROM payment p
LEFT JOIN cur c ON p.rental_id = c.rental_id
LEFT JOIN inventory i ON c.inventory_id = i.inventory_id
WHERE p.payment_id NOT IN (SELECT payment_id FROM kept)
"""

BUILD_DIM_DATE = STAR_CTES + "SELECT * FROM dim_date ORDER BY date_key"
BUILD_DIM_FILM = STAR_CTES + "SELECT * FROM dim_film"
BUILD_DIM_STORE = STAR_CTES + "SELECT * FROM dim_store"
BUILD_DIM_CLIENT = STAR_CTES + "SELECT * FROM dim_client"
BUILD_FACT_RENTAL = STAR_CTES + "SELECT * FROM fact ORDER BY rental_key"

CHECK_PRIMARY_KEYS = STAR_CTES + "SELECT * FROM pk_problems"
CHECK_NOT_NULL = STAR_CTES + "SELECT * FROM null_problems"
CHECK_FOREIGN_KEYS = STAR_CTES + "SELECT * FROM fk_problems"
CHECK_LENGTHS = STAR_CTES + "SELECT * FROM length_problems"

BUILD_STAR = STAR_CTES + """
SELECT b.table_name, b.built_rows, s.loaded FROM built b, star_ok s
"""

FULL_REFRESH_STAR = STAR_CTES + """
SELECT b.table_name, CASE WHEN s.loaded THEN b.built_rows ELSE 0 END AS rows
FROM built b, star_ok s
"""

RESUME_STAR_BUILD = FULL_REFRESH_STAR

STAGE_SOURCE_SNAPSHOTS = """
SELECT 'country' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM country
UNION ALL SELECT 'city', count(*) FROM city
UNION ALL SELECT 'address', count(*) FROM address
UNION ALL SELECT 'store', count(*) FROM store
UNION ALL SELECT 'renter', count(*) FROM renter
UNION ALL SELECT 'film', count(*) FROM film
UNION ALL SELECT 'category', count(*) FROM category
UNION ALL SELECT 'film_category', count(*) FROM film_category
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'rental', count(*) FROM rental
UNION ALL SELECT 'payment', count(*) FROM payment
"""

UPSERT_RENTAL_SNAPSHOT = STAR_CTES + "SELECT * FROM cur"

STORE_DAILY_REVENUE = STAR_CTES + """
SELECT ds.store_key, ds.city, ds.country, dd.full_date,
       CAST(sum(f.amount) AS DECIMAL(22,2)) AS store_revenue,
       CAST(count(*) AS BIGINT) AS store_rentals
FROM fact f
JOIN dim_store ds ON f.store_key = ds.store_key
JOIN dim_date dd ON f.date_key = dd.date_key
GROUP BY ds.store_key, ds.city, ds.country, dd.full_date
ORDER BY dd.full_date, ds.store_key
"""

CUSTOMER_RETENTION = STAR_CTES + """,
visits AS (
    SELECT f.customer_key, f.amount, CAST(date_trunc('month', dd.full_date) AS DATE) AS active_month
    FROM fact f JOIN dim_date dd ON f.date_key = dd.date_key
),
firsts AS (SELECT customer_key, min(active_month) AS cohort_month FROM visits GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month)
SELECT cohort_month, active_month, cohort_customers,
       count(DISTINCT customer_key) AS active_customers,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT customer_key) / cohort_customers AS retention
FROM visits JOIN firsts USING (customer_key) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, active_month, cohort_customers
"""

CATEGORIES_BY_COUNTRY = STAR_CTES + """
SELECT ds.country, df.category, count(*) AS rentals,
       CAST(sum(f.amount) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT f.customer_key) AS customers
FROM fact f
JOIN dim_store ds ON f.store_key = ds.store_key
JOIN dim_film df ON f.film_key = df.film_key
GROUP BY ds.country, df.category
"""

CUSTOMER_LIFETIME_VALUE = STAR_CTES + """
SELECT dc.customer_key, dc.full_name, dc.city, dc.country,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(f.amount) AS DECIMAL(22,2)) AS revenue,
       min(dd.full_date) AS first_rental_day,
       max(dd.full_date) AS last_rental_day
FROM fact f
JOIN dim_client dc ON f.customer_key = dc.customer_key
JOIN dim_date dd ON f.date_key = dd.date_key
GROUP BY dc.customer_key, dc.full_name, dc.city, dc.country
ORDER BY revenue DESC NULLS LAST, dc.customer_key
"""

FILM_STOCK_OUTS = """
WITH cur AS (
    SELECT inventory_id, epoch_us(rental_date) AS s, epoch_us(return_date) AS r FROM rental
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
),
period AS (SELECT min(s) AS first, max(s) AS last, max(s) - min(s) AS length FROM cur),
outs AS (
    SELECT c.inventory_id, c.s,
           least(coalesce(c.r, p.last), p.last,
                 coalesce((SELECT min(n.s) FROM cur n WHERE n.inventory_id = c.inventory_id AND n.s > c.s), p.last)) AS e
    FROM cur c, period p WHERE c.s IS NOT NULL AND (c.r IS NULL OR c.r >= c.s)
),
placed AS (SELECT store_id, film_id, o.* FROM outs o JOIN inventory USING (inventory_id) WHERE e > s),
times AS (SELECT DISTINCT store_id, film_id, unnest([s, e]) AS t FROM placed),
spans AS (SELECT *, lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t) AS u FROM times),
used AS (
    SELECT store_id, film_id, t, u, count(DISTINCT inventory_id) AS n
    FROM spans JOIN placed USING (store_id, film_id) WHERE s <= t AND e >= u GROUP BY ALL
),
stock AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY ALL)
SELECT store_id, film_id, copies,
       CASE WHEN length > 0 THEN coalesce(sum(n * (u - t)), 0) / (copies * length) END AS out_share,
       CASE WHEN length > 0 THEN coalesce(sum(u - t) FILTER (n = copies), 0) / length END AS sold_out_share
FROM stock LEFT JOIN used USING (store_id, film_id), period
GROUP BY store_id, film_id, copies, length
"""

PUBLISH_WIDE_RENTALS = STAR_CTES + """,
films AS (
    SELECT film_key, min(title) AS title, list_sort(list(DISTINCT category)) AS categories
    FROM dim_film GROUP BY film_key
)
SELECT f.rental_key, d.full_date, f.amount, f.film_key, m.title, m.categories,
       f.store_key, s.city AS store_city, s.state AS store_state, s.country AS store_country,
       f.customer_key, c.city AS customer_city, c.state AS customer_state, c.country AS customer_country
FROM fact f
JOIN dim_date d USING (date_key)
LEFT JOIN films m ON m.film_key = f.film_key
LEFT JOIN dim_store s ON s.store_key = f.store_key
LEFT JOIN dim_client c ON c.customer_key = f.customer_key
"""

REVENUE_AS_REPORTED = """
WITH versions AS (
    SELECT DISTINCT r.*, coalesce(a.arrived_at, r.last_update) AS arrived
    FROM rental r LEFT JOIN rental_arrival a ON a.rental_id = r.rental_id AND a.last_update = r.last_update
),
paid AS (
    SELECT p.*, coalesce(a.arrived_at, p.last_update) AS arrived
    FROM payment p LEFT JOIN payment_arrival a USING (payment_id)
),
span AS (SELECT min(arrived) AS a, max(arrived) AS z FROM (SELECT arrived FROM versions UNION ALL SELECT arrived FROM paid)),
dates AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', a), date_trunc('month', z) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS report_date
    FROM span
),
known AS (
    SELECT report_date, v.* FROM dates JOIN versions v ON v.arrived < report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, rental_id ORDER BY last_update DESC) = 1
),
reports AS (
    SELECT k.report_date, CAST(date_trunc('month', k.rental_date) AS DATE) AS rental_month,
           CAST(sum(p.amount) AS DECIMAL(22,2)) AS revenue, count(*) AS rentals
    FROM known k
    JOIN paid p ON p.rental_id = k.rental_id AND p.arrived < k.report_date
    JOIN inventory i ON i.inventory_id = k.inventory_id
    WHERE k.customer_id IS NOT NULL AND i.film_id IS NOT NULL AND i.store_id IS NOT NULL AND k.rental_date IS NOT NULL
    GROUP BY ALL
)
SELECT n.report_date, n.rental_month, n.revenue, n.rentals,
       CAST(coalesce(n.revenue, 0) - coalesce(b.revenue, 0) AS DECIMAL(23,2)) AS revenue_change
FROM reports n LEFT JOIN reports b
  ON b.rental_month = n.rental_month AND b.report_date = n.report_date - INTERVAL 1 MONTH
"""

QUERIES: dict[str, str] = {
    "kpis": KPIS,
    "format_kpis": FORMAT_KPIS,
    "revenue_by_day": REVENUE_BY_DAY,
    "rentals_by_month": RENTALS_BY_MONTH,
    "revenue_by_store": REVENUE_BY_STORE,
    "revenue_by_film": REVENUE_BY_FILM,
    "top20_films": TOP20_FILMS,
    "films_in_category": FILMS_IN_CATEGORY,
    "top10_films": TOP10_FILMS,
    "top_film_revenue_by_title": TOP_FILM_REVENUE_BY_TITLE,
    "customer_analysis": CUSTOMER_ANALYSIS,
    "customers_in_country": CUSTOMERS_IN_COUNTRY,
    "top10_customer_cities": TOP10_CUSTOMER_CITIES,
    "customer_segment_points": CUSTOMER_SEGMENT_POINTS,
    "top_customer_value_by_city": TOP_CUSTOMER_VALUE_BY_CITY,
    "category_performance": CATEGORY_PERFORMANCE,
    "category_share": CATEGORY_SHARE,
    "stores_in_country": STORES_IN_COUNTRY,
    "top10_stores": TOP10_STORES,
    "store_map_points": STORE_MAP_POINTS,
    "top_store_revenue_by_city": TOP_STORE_REVENUE_BY_CITY,
    "filter_values": FILTER_VALUES,
    "reconcile_report_totals": RECONCILE_REPORT_TOTALS,
    "flatten_geography": FLATTEN_GEOGRAPHY,
    "extract_paid_rentals": EXTRACT_PAID_RENTALS,
    "row_audit": ROW_AUDIT,
    "dropped_fact_rows": DROPPED_FACT_ROWS,
    "build_dim_date": BUILD_DIM_DATE,
    "build_dim_film": BUILD_DIM_FILM,
    "build_dim_store": BUILD_DIM_STORE,
    "build_dim_client": BUILD_DIM_CLIENT,
    "build_fact_rental": BUILD_FACT_RENTAL,
    "check_primary_keys": CHECK_PRIMARY_KEYS,
    "check_not_null": CHECK_NOT_NULL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "check_lengths": CHECK_LENGTHS,
    "build_star": BUILD_STAR,
    "full_refresh_star": FULL_REFRESH_STAR,
    "resume_star_build": RESUME_STAR_BUILD,
    "stage_source_snapshots": STAGE_SOURCE_SNAPSHOTS,
    "upsert_rental_snapshot": UPSERT_RENTAL_SNAPSHOT,
    "stream_rental_snapshot": UPSERT_RENTAL_SNAPSHOT,
    "stream_revenue_by_day": REVENUE_BY_DAY,
    "stream_kpis": KPIS,
    "store_daily_revenue": STORE_DAILY_REVENUE,
    "customer_retention": CUSTOMER_RETENTION,
    "film_stock_outs": FILM_STOCK_OUTS,
    "publish_wide_rentals": PUBLISH_WIDE_RENTALS,
    "revenue_as_reported": REVENUE_AS_REPORTED,
    "run_warehouse_sql": CATEGORIES_BY_COUNTRY,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE,
}
