"""DuckDB reference queries for the exact results of the product index jobs in the home country."""

from aislewise.plans.catalog_sql import current_products_where
from aislewise.plans.words_sql import (
    IS_NONZERO,
    STORED_VECTORS,
    top_k_matches,
    with_embeddings,
    mean_vectors,
)


def index_entries_where(condition: str) -> str:
    """Build a query for the index entries of the product rows that match `condition`."""
    return f"""
    SELECT country_id, product_id, product_name, category_path, clean_text, vector
    FROM ({with_embeddings(current_products_where(condition), "clean_text")}) WHERE {IS_NONZERO}
    """


INDEX_ENTRIES = (
    f"SELECT * EXCLUDE (country_id) FROM ({index_entries_where('country_id = 1')})"
)

INDEX_CHANGES = f"""
SELECT product_id,
       CASE WHEN earlier.clean_text IS NULL THEN 'added'
            WHEN later.clean_text IS NULL THEN 'removed'
            WHEN earlier.product_name = later.product_name
             AND earlier.category_path = later.category_path THEN 'kept'
            ELSE 'changed' END AS outcome,
       later.clean_text, later.vector
FROM ({index_entries_where("country_id = 1 AND loaded_at < TIMESTAMP '2022-09-01'")}) earlier
FULL JOIN ({INDEX_ENTRIES}) later USING (product_id)
"""

_KEYWORD_PAIRS = f"""
SELECT word, product_id, list_cosine_similarity(keyword.vector, entry.vector) AS cosine
FROM (FROM ({STORED_VECTORS}) WHERE {IS_NONZERO}) keyword, ({INDEX_ENTRIES}) entry
"""

KEYWORD_TOP_PRODUCTS = top_k_matches(_KEYWORD_PAIRS, "word", "product_id", 10)

CATEGORISED_PRODUCTS = f"FROM ({INDEX_ENTRIES}) WHERE category_path <> ''"

CATEGORY_CENTROIDS = mean_vectors(CATEGORISED_PRODUCTS, "category_path", scaled=True)

MISCATEGORISED_PRODUCTS = f"""
WITH filed AS ({CATEGORISED_PRODUCTS}),
scored AS (
    SELECT product_id, filed.category_path, centre.category_path AS best_path,
           if(list_dot_product(centre.vector, centre.vector) = 0, 0,
              list_cosine_similarity(filed.vector, centre.vector)) AS cosine
    FROM filed, ({mean_vectors("FROM filed", "category_path", scaled=True)}) centre)
SELECT product_id, category_path, own.cosine AS own_cosine, best.best_path,
       best.cosine AS best_cosine
FROM (FROM scored WHERE best_path = category_path) own
JOIN ({top_k_matches("FROM scored", "product_id", "best_path", 1)}) best USING (product_id)
WHERE round(best.cosine, 6) > round(own.cosine, 6)
"""
