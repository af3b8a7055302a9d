"""DuckDB reference queries over the source tables. Tests compare each batch job's output with its query."""

# Shared subqueries, each a complete SELECT.

_ID = "coalesce(CASE WHEN regexp_full_match({0}, '[0-9]+') THEN try_cast({0} AS BIGINT) END, 0)"
_DAY = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') "
    "AND {0} NOT LIKE '0000%' THEN try_cast({0}[1:10] AS DATE) END"
)

CLEANSED_LANDING = f"""
SELECT change_id, extract_date, {_ID.format("l.rental_id")} AS rental_id, {_DAY.format("l.rental_date")} AS rental_date,
       {_ID.format("l.inventory_id")} AS inventory_id, {_ID.format("l.customer_id")} AS customer_id,
       {_DAY.format("l.return_date")} AS return_date, {_ID.format("l.staff_id")} AS staff_id,
       coalesce(l.last_update, '') AS last_update, l.return_date AS return_text
FROM landing_rental l
"""

LATEST_LANDED = f"""
SELECT * FROM ({CLEANSED_LANDING}) WHERE rental_id <> 0
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY change_id DESC) = 1
"""

LATEST_CUSTOMER_CHANGES = """
SELECT * FROM customer_feed QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1
"""

UPSERTED_CUSTOMERS = f"""
SELECT *, row_number() OVER (ORDER BY customer_id NOT IN (SELECT customer_id FROM src_customer), customer_id)
          AS customer_key
FROM (SELECT * FROM ({LATEST_CUSTOMER_CHANGES})
      UNION ALL BY NAME SELECT * FROM src_customer ANTI JOIN customer_feed USING (customer_id))
"""

OBSERVED_DAYS = """
SELECT date FROM (SELECT rental_date::DATE AS date FROM src_rental UNION SELECT return_date::DATE FROM src_rental)
WHERE date IS NOT NULL
"""

MATCHED_RENTALS = """
SELECT r.*, film_id
FROM src_rental r JOIN src_customer USING (customer_id) JOIN src_inventory USING (inventory_id)
JOIN src_film USING (film_id)
"""

COMPLETED_FACTS = f"SELECT * FROM ({MATCHED_RENTALS}) WHERE rental_date IS NOT NULL AND return_date IS NOT NULL"

PUBLISHED_ROWS = f"""
SELECT 'dim_customer' AS dataset, create_date::DATE AS date_partition, customer_id AS id FROM src_customer
UNION ALL SELECT 'dim_film', last_update::DATE, film_id FROM src_film
UNION ALL SELECT 'dim_category', last_update::DATE, category_id FROM src_category
UNION ALL SELECT 'dim_date', date, strftime(date, '%Y%m%d')::BIGINT FROM ({OBSERVED_DAYS})
UNION ALL SELECT 'fact_rentals', rental_date::DATE, rental_id FROM ({COMPLETED_FACTS})
"""

_FIXED_HOLIDAY = (
    "(strftime({0}, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25') "
    "OR strftime({0}, '%m-%d') = '06-19' AND year({0}) >= 2021)"
)

# The date dimension's select list, for a column named date. Uses the holiday rules in effect since 1986.
CALENDAR_COLUMNS = f"""
strftime(date, '%Y%m%d')::INT AS date_key, date, day(date)::INT AS day, month(date)::INT AS month,
year(date)::INT AS year, dayname(date) AS day_of_week,
{_FIXED_HOLIDAY.format("date")}
OR isodow(date) = 5 AND {_FIXED_HOLIDAY.format("date + 1")}
OR isodow(date) = 1 AND ({_FIXED_HOLIDAY.format("date - 1")}
                         OR month(date) IN (1, 2) AND (day(date) + 6) // 7 = 3
                         OR month(date) = 5 AND month(date + 7) = 6
                         OR month(date) = 9 AND (day(date) + 6) // 7 = 1
                         OR month(date) = 10 AND (day(date) + 6) // 7 = 2)
OR isodow(date) = 4 AND month(date) = 11 AND (day(date) + 6) // 7 = 4 AS is_holiday,
isodow(date) >= 6 AS is_weekend, quarter(date)::INT AS quarter
"""

# Dimensions.

DIM_CUSTOMER_DIRECT = """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key, first_name, last_name, email,
       address, city, country
FROM src_customer JOIN src_address USING (address_id) JOIN src_city USING (city_id) JOIN src_country USING (country_id)
"""

DIM_CUSTOMER_LAKE = """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key, coalesce(first_name, '') AS first_name,
       coalesce(last_name, '') AS last_name, coalesce(email, '') AS email,
       CASE WHEN a.address_id IS NOT NULL THEN coalesce(address, '') END AS address,
       CASE WHEN t.city_id IS NOT NULL THEN coalesce(city, '') END AS city,
       CASE WHEN n.country_id IS NOT NULL THEN coalesce(country, '') END AS country
FROM src_customer c LEFT JOIN src_address a ON a.address_id = c.address_id
LEFT JOIN src_city t ON t.city_id = a.city_id LEFT JOIN src_country n ON n.country_id = t.country_id
"""

DIM_FILM_DIRECT = """
SELECT film_id, dense_rank() OVER (ORDER BY film_id) AS film_key, title, description, release_year,
       l.name AS language, c.name AS category
FROM src_film JOIN src_language l USING (language_id) JOIN src_film_category USING (film_id)
JOIN src_category c USING (category_id)
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY category_id DESC) = 1
"""

DIM_FILM_LAKE = """
SELECT film_id, row_number() OVER (ORDER BY film_id) AS film_key, coalesce(title, '') AS title,
       coalesce(description, '') AS description, if(release_year > 0, release_year, 0) AS release_year,
       (SELECT coalesce(name, '') FROM src_language l WHERE l.language_id = f.language_id) AS language,
       (SELECT coalesce(name, '') FROM src_film_category l JOIN src_category USING (category_id)
        WHERE l.film_id = f.film_id ORDER BY category_id DESC LIMIT 1) AS category,
       if(language_id > 0, language_id, 0) AS language_id,
       if(original_language_id > 0, original_language_id, 0) AS original_language_id
FROM src_film f
"""

DIM_CATEGORY_LOAD = """
SELECT category_id, row_number() OVER (ORDER BY category_id) AS category_key, coalesce(name, '') AS name
FROM src_category
"""

DIM_DATE_OBSERVED = f"SELECT {CALENDAR_COLUMNS} FROM ({OBSERVED_DAYS})"

HOLIDAY_CALENDAR = f"""
SELECT {CALENDAR_COLUMNS}
FROM (SELECT unnest(generate_series(DATE '2000-01-01', make_date(year(max(rental_date)) + 1, 12, 31),
                                    INTERVAL 1 DAY))::DATE AS date
      FROM src_rental)
"""

# Loads and publishing.

DIRECT_WAREHOUSE_LOAD = f"""
SELECT rental_id, row_number() OVER (ORDER BY rental_id) AS rental_key, rental_date::DATE AS rental_date,
       return_date::DATE AS return_date, customer_key, film_key, strftime(rental_date, '%Y%m%d')::INT AS date_key
FROM src_rental JOIN ({DIM_CUSTOMER_DIRECT}) USING (customer_id) JOIN src_inventory USING (inventory_id)
JOIN ({DIM_FILM_DIRECT}) USING (film_id)
"""

LAKE_WAREHOUSE_LOAD = f"""
WITH c AS (SELECT *, row_number() OVER (ORDER BY customer_id) AS customer_key FROM src_customer WHERE customer_id > 0),
     f AS (SELECT *, row_number() OVER (ORDER BY film_id) AS film_key FROM src_film WHERE film_id > 0)
SELECT rental_id, row_number() OVER (ORDER BY rental_date, rental_id) AS rental_key, rental_date, return_date,
       customer_key, film_key, strftime(rental_date, '%Y%m%d')::INT AS date_key,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name, coalesce(title, '') AS film_title
FROM ({LATEST_LANDED}) JOIN c USING (customer_id) JOIN src_inventory USING (inventory_id) JOIN f USING (film_id)
WHERE rental_date IS NOT NULL AND return_date IS NOT NULL AND inventory_id > 0
"""

RENTALS_ENRICHED = """
SELECT rental_id, rental_date::DATE AS rental_date, return_date::DATE AS return_date,
       CASE WHEN c.customer_id IS NOT NULL THEN coalesce(first_name, '') END AS first_name,
       CASE WHEN c.customer_id IS NOT NULL THEN coalesce(last_name, '') END AS last_name,
       CASE WHEN i.inventory_id IS NOT NULL THEN coalesce(i.film_id, 0) END AS film_id,
       CASE WHEN f.film_id IS NOT NULL THEN coalesce(title, '') END AS title
FROM src_rental r LEFT JOIN src_customer c ON c.customer_id = r.customer_id
LEFT JOIN src_inventory i ON i.inventory_id = r.inventory_id LEFT JOIN src_film f ON f.film_id = i.film_id
"""

LANDING_EXPORT = " UNION ALL ".join(
    [
        f"SELECT '{name}' AS table_name, if(count(*) > 0, 'written', 'skipped') AS status, count(*) AS row_count "
        f"FROM src_{name}"
        for name in "address category city country customer film film_category inventory language rental".split()
    ]
    + [
        "SELECT unnest(['actor', 'film_actor', 'payment', 'staff', 'store']), 'failed', NULL"
    ]
)

CSV_ROUND_TRIP = "SELECT * REPLACE (nullif(title, '') AS title, nullif(description, '') AS description) FROM src_film"

LAKE_PUBLISH_BY_DAY = f"""
SELECT dataset, date_partition, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM ({PUBLISHED_ROWS}) GROUP BY ALL
"""

EXTERNAL_TABLES_REGISTER = f"""
SELECT dataset AS table_name, 'parquet' AS classification, count(id) AS row_count,
       count(DISTINCT date_partition) AS day_count, min(date_partition) AS first_day, max(date_partition) AS last_day
FROM (SELECT unnest(['dim_customer', 'dim_film', 'dim_category', 'dim_date', 'fact_rentals']) AS dataset)
LEFT JOIN ({PUBLISHED_ROWS}) USING (dataset) GROUP BY dataset
"""

STAR_TABLES_CREATE = f"""
WITH declared (table_name, names) AS (VALUES
    ('dim_customer', ['customer_key', 'customer_id', 'first_name', 'last_name', 'email', 'address', 'city', 'country']),
    ('dim_film', ['film_key', 'film_id', 'title', 'description', 'release_year', 'language', 'category']),
    ('dim_date', ['date_key', 'date', 'day', 'month', 'year', 'day_of_week', 'is_holiday', 'is_weekend', 'quarter']),
    ('fact_rentals', ['rental_key', 'rental_date', 'customer_key', 'return_date', 'film_key', 'date_key', 'rental_id']))
SELECT table_name, column_name, list_position(names, column_name)::INT AS position,
       CASE WHEN column_name IN ('date_key', 'release_year', 'day', 'month', 'year', 'quarter') THEN 'int'
            WHEN suffix(column_name, '_key') OR suffix(column_name, '_id') THEN 'bigint'
            WHEN suffix(column_name, 'date') THEN 'date'
            WHEN prefix(column_name, 'is_') THEN 'boolean' ELSE 'string' END AS data_type,
       if(table_name = 'dim_date', (SELECT count(*) FROM ({OBSERVED_DAYS})), 0) AS row_count
FROM (SELECT *, unnest(names) AS column_name FROM declared)
"""

# Assumes that each month fits in one compacted file.
LAKE_MONTH_COMPACTION = """
SELECT strftime(rental_date, '%Y-%m') AS month_partition, count(*) AS row_count,
       count(DISTINCT rental_date::DATE) AS day_count, min(rental_id) AS min_rental_id,
       max(rental_id) AS max_rental_id, 1::BIGINT AS file_count
FROM src_rental GROUP BY 1
"""

DATABASE_WAREHOUSE_REFRESH = f"""
SELECT dataset AS table_name, count(id) AS row_count, if(dataset = 'dim_date', max(id), nullif(count(id), 0)) AS max_key
FROM (SELECT unnest(['dim_customer', 'dim_film', 'dim_category', 'dim_date', 'fact_rentals']) AS dataset)
LEFT JOIN ({PUBLISHED_ROWS}) USING (dataset) GROUP BY dataset
"""

# Customer feed jobs.

DIM_CUSTOMER_UPSERT = f"""
WITH places AS (FROM src_address LEFT JOIN src_city USING (city_id) LEFT JOIN src_country USING (country_id)),
     earlier AS (SELECT customer_id, [first_name, last_name, email, address, city, country] AS attributes
                 FROM src_customer LEFT JOIN places USING (address_id))
SELECT customer_id, customer_key, first_name, last_name, email, address, city, country,
       CASE WHEN attributes IS NULL THEN 'inserted'
            WHEN attributes IS DISTINCT FROM [first_name, last_name, email, address, city, country] THEN 'updated'
            ELSE 'unchanged' END AS action
FROM ({UPSERTED_CUSTOMERS}) LEFT JOIN places USING (address_id) LEFT JOIN earlier USING (customer_id)
"""

DATABASE_DIMENSION_UPSERT = f"""
SELECT customer_id, customer_key, first_name, last_name, email FROM ({UPSERTED_CUSTOMERS})
"""

CUSTOMER_EMAIL_UPSERT = f"""
SELECT customer_id, c.first_name, c.last_name, if(change_id IS NULL, c.email, e.email) AS email, c.address_id, c.active
FROM src_customer c LEFT JOIN ({LATEST_CUSTOMER_CHANGES}) e USING (customer_id)
UNION ALL
SELECT customer_id, first_name, last_name, email, address_id, active
FROM ({LATEST_CUSTOMER_CHANGES}) ANTI JOIN src_customer USING (customer_id)
"""

LATE_CUSTOMER_BACKFILL = f"""
SELECT customer_id, (SELECT count(*) FROM src_customer) + row_number() OVER (ORDER BY customer_id) AS customer_key,
       first_name, last_name, email, if(change_id IS NULL, 'pending', 'filled') AS status, rental_count
FROM (SELECT customer_id, count(*) AS rental_count FROM src_rental ANTI JOIN src_customer USING (customer_id)
      WHERE customer_id IS NOT NULL GROUP BY 1)
LEFT JOIN ({LATEST_CUSTOMER_CHANGES}) USING (customer_id)
"""

DIM_CUSTOMER_HISTORY = """
WITH states AS (
    SELECT customer_id, first_name, last_name, email, address_id, NULL::TIMESTAMP AS valid_from FROM src_customer
    UNION ALL
    SELECT customer_id, first_name, last_name, email, address_id, last_update FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id, last_update ORDER BY change_id DESC) = 1),
versions AS (
    FROM states QUALIFY [first_name, last_name, email, address_id::TEXT] IS DISTINCT FROM
        lag([first_name, last_name, email, address_id::TEXT])
        OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST))
SELECT customer_id, (row_number() OVER w)::INT AS version_no, first_name, last_name, email, address_id, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""

RENTAL_CUSTOMER_AS_OF = """
WITH in_force AS (
    SELECT rental_id, e.change_id, if(e.change_id IS NULL, c.address_id, e.address_id) AS address_id
    FROM src_rental r LEFT JOIN src_customer c ON c.customer_id = r.customer_id
    LEFT JOIN customer_feed e ON e.customer_id = r.customer_id AND e.last_update <= r.rental_date
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY e.last_update DESC, e.change_id DESC) = 1)
SELECT rental_id, change_id, address_id, country
FROM in_force LEFT JOIN src_address USING (address_id) LEFT JOIN src_city USING (city_id)
LEFT JOIN src_country USING (country_id)
"""

# Rental feed jobs.

LANDING_RENTAL_CLEANSE = (
    f"SELECT * EXCLUDE (extract_date, return_text) FROM ({CLEANSED_LANDING})"
)

FACT_REJECTS = f"""
SELECT change_id, rental_id,
       CASE WHEN rental_id = 0 THEN 'id'
            WHEN rental_date IS NULL OR return_date IS NULL THEN 'date'
            WHEN i.inventory_id IS NULL THEN 'inventory'
            WHEN c.customer_id IS NULL THEN 'customer'
            WHEN f.film_id IS NULL THEN 'film' END AS reject_reason
FROM (FROM ({LATEST_LANDED}) UNION FROM ({CLEANSED_LANDING}) WHERE rental_id = 0) r
LEFT JOIN src_inventory i ON i.inventory_id = nullif(r.inventory_id, 0)
LEFT JOIN src_customer c ON c.customer_id = nullif(r.customer_id, 0)
LEFT JOIN src_film f ON f.film_id = nullif(i.film_id, 0)
WHERE reject_reason IS NOT NULL
"""

FACT_INCREMENTAL_APPEND = f"""
SELECT rental_id, row_number() OVER (ORDER BY batch_month, rental_id) AS rental_key, rental_date, return_date,
       customer_id, inventory_id, batch_month
FROM (SELECT *, date_trunc('month', extract_date)::DATE AS batch_month FROM ({CLEANSED_LANDING})
      WHERE rental_id <> 0 AND rental_date IS NOT NULL AND return_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY batch_month, change_id DESC) = 1)
"""

FACT_LATE_CHANGES_MERGE = f"""
WITH stored AS (
    SELECT rental_id, rental_date::DATE AS rental_date, return_date::DATE AS return_date, customer_id, inventory_id
    FROM src_rental),
merged AS (
    SELECT rental_id, l.rental_date, coalesce(l.return_date, s.return_date) AS return_date, l.customer_id,
           l.inventory_id
    FROM ({CLEANSED_LANDING}) l LEFT JOIN stored s USING (rental_id)
    WHERE l.rental_date IS NOT NULL AND 0 NOT IN (rental_id, l.inventory_id, l.customer_id)
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY change_id DESC) = 1),
changed AS (FROM merged EXCEPT FROM stored)
SELECT *, if(rental_id IN (SELECT rental_id FROM stored), 'updated', 'inserted') AS action FROM changed
UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (rental_id)
"""

DAILY_COUNTS_REFRESH = f"""
SELECT rental_date, count(*) AS rental_count, count(*) - count(return_date) AS open_count
FROM ({LATEST_LANDED}) GROUP BY 1
"""

# Popularity.

CUSTOMER_POPULARITY = """
SELECT customer_id, count(*) AS rental_count, count(*) / sum(count(*)) OVER () AS weight
FROM src_rental WHERE customer_id IS NOT NULL GROUP BY 1
"""

FILM_POPULARITY = """
SELECT film_id, count(*) AS rental_count, count(*) / sum(count(*)) OVER () AS weight
FROM src_rental JOIN src_inventory USING (inventory_id) WHERE film_id IS NOT NULL GROUP BY 1
"""

COPIES_BY_FILM = """
SELECT film_id, count(*) AS copy_count, list(inventory_id ORDER BY inventory_id) AS inventory_ids
FROM src_inventory WHERE film_id IS NOT NULL GROUP BY 1
"""

FILM_COPY_POSITIONS = """
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY inventory_id) AS position, inventory_id
FROM src_inventory WHERE film_id IS NOT NULL
"""

# Jobs that share a star schema.

SHARED_WAREHOUSE_LOADS = f"""
WITH rentals AS (
    SELECT *, rental_date::DATE AS date, customer_id IN (SELECT customer_id FROM ({DIM_CUSTOMER_DIRECT})) AS resides,
           film_id IN (SELECT film_id FROM ({DIM_FILM_DIRECT})) AS is_listed,
           rental_date NOTNULL AND return_date NOTNULL AND least(rental_id, customer_id, inventory_id, film_id) > 0
           AS in_lake
    FROM ({MATCHED_RENTALS}))
SELECT rental_id, row_number() OVER (ORDER BY if(in_lake, date, NULL) NULLS LAST, rental_id) AS rental_key,
       date AS rental_date, return_date::DATE AS return_date, if(in_lake, 'lake', 'direct') AS first_load, customer_id,
       if(resides, email, coalesce(email, '')) AS email, film_id, if(is_listed, title, coalesce(title, '')) AS title,
       is_holiday
FROM rentals JOIN src_customer USING (customer_id) JOIN src_film USING (film_id)
LEFT JOIN ({DIM_DATE_OBSERVED}) USING (date) WHERE in_lake OR resides AND is_listed
"""

CUSTOMER_ERASURE = f"""
SELECT customer_id, if(active = 0, NULL, d.first_name) AS first_name, if(active = 0, NULL, d.last_name) AS last_name,
       if(active = 0, NULL, d.email) AS email, if(active = 0, NULL, address) AS address,
       coalesce(facts, 0) AS rental_count, if(active = 0, 0, rental_count) AS named_count
FROM ({DIM_CUSTOMER_LAKE}) d JOIN src_customer USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS facts FROM ({COMPLETED_FACTS}) GROUP BY 1) USING (customer_id)
"""
