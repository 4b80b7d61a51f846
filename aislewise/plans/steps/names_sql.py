"""DuckDB reference queries for the text cleaning and embedding steps in the home country."""

from aislewise.functions import text_sql
from aislewise.plans.catalog_sql import (
    NULL_FILLED_PRODUCTS,
    NUMERIC_PRODUCT_ID,
    current_products_where,
)
from aislewise.plans.index_sql import INDEX_ENTRIES
from aislewise.plans.terms_sql import ALL_SEARCH_TEXTS, SEARCHED_WORDS
from aislewise.plans.words_sql import (
    IS_NONZERO,
    STORED_VECTORS,
    top_k_matches,
    composed_vectors,
    with_embeddings,
)


def _chain_cleaning_step(source_sql: str, step, input_expr: str = "text_after") -> str:
    names_sql = f"SELECT product_id, {input_expr} AS text_before FROM ({source_sql})"
    return f"SELECT *, {step('text_before')} AS text_after FROM ({names_sql})"


NAMES_WITHOUT_NEWLINES = _chain_cleaning_step(
    NULL_FILLED_PRODUCTS, text_sql.flatten_newlines, "product_name"
)
NAMES_IN_ASCII = _chain_cleaning_step(NAMES_WITHOUT_NEWLINES, text_sql.fold_to_ascii)
NAMES_WITHOUT_PUNCTUATION = _chain_cleaning_step(
    NAMES_IN_ASCII, text_sql.strip_punctuation
)
NAMES_WITHOUT_SHORT_TOKENS = _chain_cleaning_step(
    NAMES_WITHOUT_PUNCTUATION, text_sql.drop_short_tokens
)
NAMES_WITHOUT_DIGITS = _chain_cleaning_step(
    NAMES_WITHOUT_SHORT_TOKENS, text_sql.strip_digits
)
NAMES_TRIMMED = _chain_cleaning_step(
    NAMES_WITHOUT_DIGITS, text_sql.strip_edges, "lower(text_after)"
)

COUNTRY_PRODUCTS = "SELECT * FROM products WHERE country_id = 1"

NULL_FILLED_LISTINGS = f"""
SELECT product_id, product_name, category_path FROM ({NULL_FILLED_PRODUCTS}) WHERE country_id = 1
"""

PRODUCT_NUMBERS = (
    f"SELECT product_id, {NUMERIC_PRODUCT_ID} AS product_number FROM products"
)

SPELLING_TERMS = f"SELECT DISTINCT search_text, term FROM {text_sql.with_search_term(ALL_SEARCH_TEXTS)}"

COMPOSED_SEARCH_WORDS = composed_vectors(SEARCHED_WORDS)

PRODUCT_VECTORS = f"""
SELECT product_id, clean_text, vector
FROM ({with_embeddings(current_products_where("country_id = 1"), "clean_text")})
"""

_WORD_PAIRS = f"""
SELECT product_id, word, list_cosine_similarity(entry.vector, keyword.vector) AS cosine
FROM ({INDEX_ENTRIES}) entry, (FROM ({STORED_VECTORS}) WHERE {IS_NONZERO}) keyword
"""

PRODUCT_KEYWORDS = top_k_matches(_WORD_PAIRS, "product_id", "word", 10)
