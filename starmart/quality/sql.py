"""DuckDB reference queries over the source tables. Tests compare each quality check's output with its query."""

from starmart.plans.sql import (
    COMPLETED_FACTS,
    DIM_CUSTOMER_LAKE,
    DIM_FILM_LAKE,
    DIRECT_WAREHOUSE_LOAD,
    LATEST_LANDED,
)

LANDING_DAMAGE_REPORT = """
WITH fields AS (
    SELECT extract_date, column_name, text,
           CASE WHEN coalesce(text, '') = '' THEN 'missing'
                WHEN suffix(column_name, '_id')
                THEN if(regexp_full_match(text, '[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL, 'valid', 'damaged')
                WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                     AND text NOT LIKE '0000%' AND try_cast(text[1:10] AS DATE) IS NOT NULL THEN 'valid'
                ELSE 'damaged' END AS state
    FROM landing_rental UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update)))
SELECT extract_date, column_name, count(*) FILTER (state = 'valid') AS valid_count,
       count(*) FILTER (state = 'missing') AS missing_count, count(*) FILTER (state = 'damaged') AS damaged_count,
       max(length(text))::INT AS max_length
FROM fields GROUP BY ALL
"""

LANDING_SOURCE_DIFF = f"""
WITH compared AS (
    SELECT coalesce(s.rental_id, l.rental_id) AS rental_id,
           CASE WHEN l.rental_id IS NULL THEN 'only_source' WHEN s.rental_id IS NULL THEN 'only_landing'
                ELSE 'different' END AS status,
           concat_ws(',', if(coalesce(s.customer_id, 0) <> l.customer_id, 'customer_id', NULL),
                     if(coalesce(s.inventory_id, 0) <> l.inventory_id, 'inventory_id', NULL),
                     if(s.rental_date::DATE IS DISTINCT FROM l.rental_date, 'rental_date', NULL),
                     if(s.return_date::DATE IS DISTINCT FROM l.return_date, 'return_date', NULL),
                     if(coalesce(s.staff_id, 0) <> l.staff_id, 'staff_id', NULL)) AS changed
    FROM src_rental s FULL JOIN ({LATEST_LANDED}) l ON s.rental_id = l.rental_id)
SELECT rental_id, status, if(status = 'different', changed, NULL) AS changed_columns
FROM compared WHERE status <> 'different' OR changed <> ''
"""

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"SELECT 'src_{child}' AS table_name, '{parent}_id' AS column_name, {parent}_id AS missing_id, "
    f"count(*) AS row_count FROM src_{child} ANTI JOIN src_{parent} USING ({parent}_id) "
    f"WHERE {parent}_id IS NOT NULL GROUP BY {parent}_id"
    for child, parent in [
        ("rental", "inventory"),
        ("rental", "customer"),
        ("inventory", "film"),
        ("customer", "address"),
        ("address", "city"),
        ("city", "country"),
        ("film", "language"),
        ("film_category", "film"),
        ("film_category", "category"),
    ]
)

# One row per length limit, for relations named dim_customer and dim_film.
_LENGTH_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'max_length' AS rule, "
    f"count(*) FILTER (length({column}) > {limit}) AS violations FROM {table}"
    for table, limit, columns in [
        ("dim_customer", 50, ["first_name", "last_name", "city", "country"]),
        ("dim_customer", 100, ["email", "address"]),
        ("dim_film", 50, ["language", "category"]),
        ("dim_film", 255, ["title"]),
    ]
    for column in columns
)

_KEY_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}', '{key}', 'not_null', count(*) - count({key}) FROM {table} "
    f"UNION ALL SELECT '{table}', '{key}', 'unique', count({key}) - count(DISTINCT {key}) FROM {table} "
    f"UNION ALL SELECT 'fact_rentals', '{key}', 'foreign_key', count({key}) FROM facts ANTI JOIN {table} USING ({key})"
    for table, key in [
        ("dim_customer", "customer_id"),
        ("dim_film", "film_id"),
        ("dim_date", "date_key"),
    ]
)

CONSTRAINT_REPORT = f"""
WITH dim_customer AS (
    FROM (FROM src_customer UNION ALL BY NAME FROM customer_feed) LEFT JOIN src_address USING (address_id)
    LEFT JOIN src_city USING (city_id) LEFT JOIN src_country USING (country_id)),
dim_film AS (
    SELECT film_id, title, l.name AS language, c.name AS category
    FROM src_film LEFT JOIN src_language l USING (language_id)
    LEFT JOIN (SELECT DISTINCT * FROM src_film_category JOIN src_category USING (category_id)) c USING (film_id)),
facts AS (
    SELECT customer_id, film_id, strftime(rental_date, '%Y%m%d') AS date_key
    FROM src_rental LEFT JOIN src_inventory USING (inventory_id)),
dim_date AS (SELECT DISTINCT date_key FROM facts WHERE date_key IS NOT NULL)
{_LENGTH_VIOLATIONS} UNION ALL {_KEY_VIOLATIONS}
"""

# A refresh can violate length limits, but never key constraints.
WAREHOUSE_AUDIT = f"""
WITH dim_customer AS ({DIM_CUSTOMER_LAKE}), dim_film AS ({DIM_FILM_LAKE}),
sound (table_name, columns, rules) AS (VALUES
    ('dim_customer', ['customer_key', 'customer_id'], ['not_null', 'unique']),
    ('dim_film', ['film_key', 'film_id'], ['not_null', 'unique']),
    ('dim_category', ['category_key', 'category_id'], ['not_null', 'unique']),
    ('dim_date', ['date_key'], ['not_null', 'unique']),
    ('dim_date', ['day_of_week'], ['max_length']),
    ('fact_rentals', ['rental_key', 'rental_id'], ['not_null', 'unique']),
    ('fact_rentals', ['customer_key', 'film_key', 'date_key'], ['foreign_key']))
{_LENGTH_VIOLATIONS}
UNION ALL SELECT table_name, column_name, unnest(rules), 0 FROM (SELECT *, unnest(columns) AS column_name FROM sound)
"""

STAGING_PREVIEW = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (row_number() OVER (ORDER BY {name}_id))::INT AS position, {name}_id AS row_id, "
    f"coalesce({label}::TEXT, '') AS label, count(*) OVER () AS total_rows FROM src_{name} QUALIFY position <= 5"
    for name, label in [
        ("customer", "last_name"),
        ("rental", "rental_date::DATE"),
        ("film", "title"),
        ("inventory", "film_id"),
    ]
)

LOAD_PROFILE_RECONCILIATION = f"""
SELECT rental_date, count(*) AS source_count, count(*) FILTER (direct AND lake) AS in_both,
       count(*) FILTER (direct AND NOT lake) AS direct_only, count(*) FILTER (lake AND NOT direct) AS lake_only,
       count(*) FILTER (NOT direct AND NOT lake) AS in_neither
FROM (SELECT rental_date::DATE AS rental_date, rental_id IN (SELECT rental_id FROM ({DIRECT_WAREHOUSE_LOAD})) AS direct,
             rental_id IN (SELECT rental_id FROM ({COMPLETED_FACTS})) AS lake
      FROM src_rental)
GROUP BY 1
"""
