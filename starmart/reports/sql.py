"""DuckDB reference queries over the source tables, used by the tests to verify report output."""

from starmart.plans.sql import (
    CALENDAR_COLUMNS,
    COMPLETED_FACTS,
    DIM_CUSTOMER_DIRECT,
    DIM_FILM_DIRECT,
)

# Shared subqueries, each a complete SELECT.

FACTS = f"""
FROM src_rental JOIN ({DIM_CUSTOMER_DIRECT}) USING (customer_id) JOIN src_inventory USING (inventory_id)
JOIN ({DIM_FILM_DIRECT}) USING (film_id)
"""

CATEGORY_RENTALS = """
SELECT DISTINCT r.*, film_id, category_id
FROM src_rental r JOIN src_inventory USING (inventory_id) JOIN src_film_category USING (film_id)
JOIN src_category USING (category_id)
"""

STORE_RENTALS = """
SELECT store_id, customer_id, rental_date::DATE AS rented, return_date::DATE AS returned
FROM src_rental JOIN src_inventory USING (inventory_id) WHERE store_id IS NOT NULL AND rental_date IS NOT NULL
"""

CUSTOMER_FILM_RENTALS = """
SELECT rental_id, rental_date, customer_id, film_id FROM src_rental JOIN src_inventory USING (inventory_id)
WHERE rental_date IS NOT NULL AND customer_id IS NOT NULL AND film_id IS NOT NULL
"""

HISTORY_DAYS = """
SELECT unnest(generate_series(min(rental_date)::DATE, max(rental_date)::DATE, INTERVAL 1 DAY))::DATE AS date
FROM src_rental
"""

# Standard reports.

RENTALS_BY_CUSTOMER = (
    f"SELECT customer_key, count(*) AS rental_count FROM ({FACTS}) GROUP BY 1"
)

RENTALS_BY_DATE = f"SELECT rental_date::DATE AS rental_date, count(*) AS rental_count FROM ({FACTS}) GROUP BY 1"

RENTALS_BY_WEEKDAY = f"""
SELECT dayname(rental_date) AS day_of_week, count(*) AS rental_count
FROM ({FACTS}) WHERE rental_date IS NOT NULL GROUP BY 1
"""

RENTALS_BY_CATEGORY = (
    f"SELECT category, count(*) AS rental_count FROM ({FACTS}) GROUP BY 1"
)

TOP_CUSTOMERS = f"""
SELECT first_name || ' ' || last_name AS full_name, count(*) AS rental_count
FROM ({FACTS}) GROUP BY customer_id, full_name ORDER BY rental_count DESC, customer_id LIMIT 10
"""

RENTAL_CUBE = f"""
SELECT grouping(country, category, year_quarter)::INT AS rolled_up, country, category, year_quarter,
       count(*) AS rental_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, year(rental_date) || '-Q' || quarter(rental_date) AS year_quarter FROM ({FACTS}))
GROUP BY CUBE (country, category, year_quarter) HAVING count(*) > 0
"""

SOURCE_TO_REPORTS_RUN = f"""
WITH facts AS (
    SELECT *, (SELECT coalesce(name, '') FROM src_film_category l JOIN src_category USING (category_id)
               WHERE l.film_id = f.film_id AND category_id > 0 ORDER BY category_id DESC LIMIT 1) AS category
    FROM ({COMPLETED_FACTS}) f WHERE least(rental_id, customer_id, inventory_id, film_id) > 0)
SELECT 'customer' AS report, customer_id::TEXT AS item, count(*) AS rental_count FROM facts GROUP BY 2
UNION ALL SELECT 'date', rental_date::DATE::TEXT, count(*) FROM facts GROUP BY 2
UNION ALL SELECT 'weekday', dayname(rental_date), count(*) FROM facts GROUP BY 2
UNION ALL SELECT 'category', category, count(*) FROM facts GROUP BY 2
UNION ALL (SELECT 'top_customers', customer_id::TEXT, count(*) FROM facts
           GROUP BY customer_id ORDER BY 3 DESC, customer_id LIMIT 10)
"""

# Demand.

DAILY_RENTAL_TREND = f"""
WITH rentals AS ({STORE_RENTALS}),
days AS (
    SELECT store_id, date AS rental_date,
           (SELECT count(*) FROM rentals r WHERE r.store_id = s.store_id AND rented = date) AS rental_count
    FROM (SELECT store_id, unnest((SELECT list(date) FROM ({HISTORY_DAYS}))) AS date
          FROM (SELECT DISTINCT store_id FROM rentals)) s)
SELECT *, avg(rental_count) OVER (w ROWS 6 PRECEDING) AS avg_7d,
       rental_count - lag(rental_count, 7) OVER w AS week_change, (sum(rental_count) OVER w)::BIGINT AS running_total
FROM days WINDOW w AS (PARTITION BY store_id ORDER BY rental_date)
"""

HOLIDAY_WEEKEND_DEMAND = f"""
WITH days AS (
    SELECT date, CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'workday' END AS day_type
    FROM (SELECT {CALENDAR_COLUMNS} FROM ({HISTORY_DAYS}))),
rentals AS (SELECT category_id, day_type FROM ({CATEGORY_RENTALS}) JOIN days ON rental_date::DATE = date),
cells AS (
    SELECT *, (SELECT count(*) FROM days d WHERE d.day_type = c.day_type) AS day_count,
           (SELECT count(*) FROM rentals r WHERE r.day_type = c.day_type AND r.category_id = c.category_id)
           AS rental_count
    FROM (SELECT category_id, unnest((SELECT list(DISTINCT day_type) FROM days)) AS day_type
          FROM (SELECT DISTINCT category_id FROM rentals)) c)
SELECT c.*, c.rental_count / c.day_count AS per_day, per_day / nullif(w.rental_count / w.day_count, 0) AS lift
FROM cells c LEFT JOIN cells w ON w.category_id = c.category_id AND w.day_type = 'workday'
"""

CATEGORY_ALLOCATION = f"""
WITH parts AS (
    SELECT date_trunc('month', rental_date)::DATE AS rental_month, category_id, rental_id,
           1 / count(*) OVER (PARTITION BY rental_id) AS part
    FROM ({CATEGORY_RENTALS}) WHERE rental_date IS NOT NULL)
SELECT rental_month, category_id, count(*) AS rental_count, sum(part) AS allocated, sum(part) / used AS share
FROM parts JOIN (SELECT rental_month, count(DISTINCT rental_id) AS used FROM parts GROUP BY 1) USING (rental_month)
GROUP BY rental_month, category_id, used
"""

# Customers.

CUSTOMER_ACTIVITY_PROFILE = f"""
SELECT customer_id, count(rental_id) AS rental_count, count(rental_id) - count(return_date) AS open_count,
       count(DISTINCT film_id) AS film_count, min(rental_date)::DATE AS first_rental,
       max(rental_date)::DATE AS last_rental, (DATE '2024-06-01' - last_rental)::INT AS days_since_last,
       min(category_id) AS favorite_category_id
FROM src_customer LEFT JOIN src_rental USING (customer_id) LEFT JOIN src_inventory USING (inventory_id)
LEFT JOIN (SELECT customer_id, category_id FROM ({CATEGORY_RENTALS}) GROUP BY 1, 2
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category_id) = 1)
USING (customer_id)
GROUP BY 1
"""

COHORT_RETENTION = """
WITH rentals AS (
    SELECT customer_id, rental_date,
           date_trunc('month', min(rental_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM src_rental WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, rental_date)::INT AS month_offset,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM rentals
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM rentals GROUP BY 1) USING (cohort_month)
GROUP BY 1, 2, cohort_size
"""

CUSTOMER_VISITS = """
WITH moments AS (
    SELECT customer_id, rental_date, count(*) AS rentals,
           lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date) AS previous
    FROM src_rental WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, visit_no::INT AS visit_no, min(rental_date) AS visit_start, max(rental_date) AS visit_end,
       sum(rentals)::BIGINT AS rental_count
FROM (SELECT *, count(*) FILTER (previous IS NULL OR rental_date > previous + INTERVAL 30 MINUTE)
                OVER (PARTITION BY customer_id ORDER BY rental_date) AS visit_no
      FROM moments)
GROUP BY 1, 2
"""

CUSTOMER_IDENTITY_CLUSTERS = """
WITH RECURSIVE people AS (
    SELECT customer_id, address_id, lower(trim(email, ' ')) AS email,
           nullif(lower(trim(first_name, ' ')), '') AS first_name, nullif(lower(trim(last_name, ' ')), '') AS last_name
    FROM src_customer),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM people a JOIN people b USING (email) WHERE email LIKE '%@%'
    UNION SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (first_name, last_name, address_id)),
reached (customer_id, member) AS (
    SELECT customer_id, customer_id FROM people UNION SELECT customer_id, other FROM reached JOIN links ON member = one)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
"""

# Films.

TOP_FILMS_PER_CATEGORY = f"""
SELECT category_id, rental_month,
       (row_number() OVER (PARTITION BY category_id, rental_month ORDER BY rental_count DESC, film_id))::INT
       AS position, film_id, title, rental_count
FROM (SELECT category_id, date_trunc('month', rental_date)::DATE AS rental_month, film_id, count(*) AS rental_count
      FROM ({CATEGORY_RENTALS}) WHERE rental_date IS NOT NULL GROUP BY ALL)
JOIN src_film USING (film_id)
QUALIFY position <= 10
"""

CO_RENTED_FILMS = f"""
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS baskets
    FROM (SELECT DISTINCT customer_id, rental_date, film_id FROM ({CUSTOMER_FILM_RENTALS})))
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS basket_count,
       count(*) * (SELECT count(DISTINCT (customer_id, rental_date)) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b USING (customer_id, rental_date)
WHERE a.film_id < b.film_id GROUP BY 1, 2, a.baskets, b.baskets
"""

CO_RENTED_CATEGORIES = f"""
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY category_id) AS baskets
    FROM (SELECT DISTINCT customer_id, rental_date, category_id FROM ({CATEGORY_RENTALS})
          WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL))
SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS basket_count,
       count(*) * (SELECT count(DISTINCT (customer_id, rental_date)) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b USING (customer_id, rental_date)
WHERE a.category_id < b.category_id GROUP BY 1, 2, a.baskets, b.baskets
"""

# Loans.

OVERDUE_RENTALS = """
SELECT rental_id, customer_id, film_id, rental_date::DATE + rental_duration AS due_date,
       (if(return_date::DATE <= DATE '2024-06-01', return_date::DATE, DATE '2024-06-01') - due_date)::INT AS days_late,
       if(return_date::DATE <= DATE '2024-06-01', 'returned_late', 'still_out') AS status
FROM src_rental JOIN src_inventory USING (inventory_id) JOIN src_film USING (film_id)
WHERE days_late > 0
"""

LOANS_OUT_PER_DAY = f"""
WITH rentals AS ({STORE_RENTALS})
SELECT store_id, date AS snapshot_date, count(*) FILTER (rented = date) AS started,
       count(*) FILTER (rented <= date AND (returned IS NULL OR returned > date)) AS loans_out
FROM (SELECT store_id, unnest((SELECT list(date) FROM ({HISTORY_DAYS}))) AS date
      FROM (SELECT DISTINCT store_id FROM rentals))
JOIN rentals USING (store_id) GROUP BY 1, 2
"""

OVERLAPPING_LOANS = """
WITH loans AS (FROM src_rental WHERE return_date > rental_date)
SELECT b.rental_id, inventory_id, count(*) AS blocking_count, max(a.return_date) AS busy_until
FROM loans a JOIN loans b USING (inventory_id)
WHERE (a.rental_date, a.rental_id) < (b.rental_date, b.rental_id) AND a.return_date > b.rental_date
GROUP BY 1, 2
"""

FILM_UTILIZATION = """
WITH loans AS (
    SELECT inventory_id, greatest(rental_date, TIMESTAMP '2023-06-01') AS taken,
           least(coalesce(return_date, TIMESTAMP '2024-06-01'), TIMESTAMP '2024-06-01') AS back
    FROM src_rental WHERE rental_date IS NOT NULL AND back > taken),
stretches AS (
    SELECT inventory_id, sum(change) OVER w AS loans_out, epoch_us(lead(moment) OVER w) - epoch_us(moment) AS micros
    FROM (SELECT inventory_id, unnest([taken, back]) AS moment, unnest([1, -1]) AS change FROM loans)
    WINDOW w AS (PARTITION BY inventory_id ORDER BY moment))
SELECT film_id, count(*) AS copy_count, count(*) - count(micros) AS idle_copies,
       coalesce(sum(micros), 0) / 86400e6 AS loan_days, loan_days / (366 * copy_count) AS utilization
FROM src_inventory
LEFT JOIN (SELECT inventory_id, sum(micros) AS micros FROM stretches WHERE loans_out > 0 GROUP BY 1)
USING (inventory_id)
WHERE film_id IS NOT NULL GROUP BY 1
"""
