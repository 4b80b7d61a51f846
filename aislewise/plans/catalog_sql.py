"""DuckDB SQL equivalents of the catalog text jobs for the default country."""

from aislewise.functions.text_sql import clean_text_sql, fold_to_ascii, words

NULL_FILLED_PRODUCTS = """
SELECT coalesce(product_id, '') AS product_id, country_id,
       coalesce(product_name, '') AS product_name, coalesce(category_path, '') AS category_path,
       loaded_at
FROM products
"""

PRODUCT_NAMES_CLEAN = f"""
SELECT * EXCLUDE (loaded_at), {clean_text_sql("product_name")} AS clean_text FROM ({NULL_FILLED_PRODUCTS})
"""

DEFAULT_COUNTRY_NAMES = f"FROM ({PRODUCT_NAMES_CLEAN}) WHERE country_id = 1"

PRODUCT_CORPUS = f"SELECT clean_text {DEFAULT_COUNTRY_NAMES}"

CORPUS_WORD_COUNTS = f"""
SELECT word, count(*) AS n_occurrences
FROM (SELECT unnest({words("clean_text")}) AS word {DEFAULT_COUNTRY_NAMES}) GROUP BY ALL
"""

PRODUCT_FULL_TEXT_CLEAN = f"""
SELECT *, {clean_text_sql("full_text", cap=None)} AS clean_text
FROM (SELECT product_id, category_path || ' ' || product_name AS full_text
      FROM ({NULL_FILLED_PRODUCTS}) WHERE country_id = 1)
"""

CATALOG_PROFILE = f"""
WITH taken AS (
    SELECT *, {clean_text_sql("product_name")} AS clean_text FROM products WHERE country_id = 1)
""" + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
               count({column}) AS n_non_null, count(*) FILTER ({column}::VARCHAR = '') AS n_empty
        FROM taken"""
    for column, data_type in {
        "product_id": "string",
        "country_id": "bigint",
        "product_name": "string",
        "category_path": "string",
        "loaded_at": "timestamp_ntz",
        "clean_text": "string",
    }.items()
)

NAME_NGRAM_COUNTS = f"""
WITH names AS (SELECT row_number() OVER () AS name_no, {words("clean_text")} AS w {DEFAULT_COUNTRY_NAMES}),
places AS (
    SELECT *, unnest(range(1, len(w) - n_words + 2)) AS place
    FROM (SELECT *, unnest([1, 2, 3]) AS n_words FROM names))
SELECT array_to_string(w[place:place + n_words - 1], ' ') AS ngram, n_words,
       count(*) AS n_occurrences, count(DISTINCT name_no) AS n_names
FROM places GROUP BY ALL
"""

UNITS_OF_MEASURE = f"""
WITH names AS (SELECT lower({fold_to_ascii("product_name")}) AS name {DEFAULT_COUNTRY_NAMES}),
anywhere AS (SELECT unnest(regexp_extract_all(name, '[a-z]+')) AS unit FROM names),
after_digit AS (SELECT unnest(regexp_extract_all(name, '[0-9] ?([a-z]+)', 1)) AS unit FROM names)
SELECT *
FROM (SELECT unit, count(*) AS n_occurrences FROM anywhere GROUP BY ALL)
JOIN (SELECT unit, count(*) AS n_after_digit FROM after_digit GROUP BY ALL) USING (unit)
WHERE length(unit) <= 3 AND n_after_digit > n_occurrences / 2
"""

PRODUCT_NAMES_WITHOUT_UNITS = f"""
WITH names AS (
    SELECT product_id, clean_text, {words("clean_text")} AS all_words,
           (SELECT coalesce(list(unit), []) FROM ({UNITS_OF_MEASURE})) AS units
    {DEFAULT_COUNTRY_NAMES})
SELECT product_id, clean_text, coalesce(array_to_string(kept, ' '), '') AS bare_text,
       (len(all_words) - len(kept))::INT AS n_removed
FROM (SELECT *, list_filter(all_words, lambda w: NOT list_contains(units, w)) AS kept FROM names)
"""

NUMERIC_PRODUCT_ID = (
    "try_cast(regexp_extract(product_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT)"
)

PRODUCTS_WITH_NUMERIC_ID = f"""
FROM (SELECT * REPLACE ({NUMERIC_PRODUCT_ID} AS product_id) FROM ({NULL_FILLED_PRODUCTS}))
WHERE product_id IS NOT NULL
"""


def current_products_where(condition: str) -> str:
    """Build SQL for the latest record per country and product among rows matching `condition`."""
    return f"""
    SELECT *, {clean_text_sql("product_name")} AS clean_text FROM ({PRODUCTS_WITH_NUMERIC_ID}) WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY country_id, product_id
        ORDER BY loaded_at DESC, product_name DESC, category_path DESC) = 1
    """


CURRENT_PRODUCTS = current_products_where("country_id IS NOT NULL")
