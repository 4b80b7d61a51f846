"""DuckDB SQL equivalents of the word model jobs."""

from aislewise.functions.text_sql import clean_text_sql, pieces, words
from aislewise.plans.terms_sql import SEARCH_TERMS, SEARCHED_WORDS

STORED_VECTORS = "SELECT word, vector::DOUBLE[] AS vector FROM word_vectors"
STORED_SUBWORDS = (
    f"SELECT unnest({pieces('word')}) AS piece, vector FROM ({STORED_VECTORS})"
)
IS_NONZERO = "list_dot_product(vector, vector) > 0"

_ZERO_VECTOR = (
    "(SELECT list_transform(any_value(vector), lambda x: 0::DOUBLE) FROM word_vectors)"
)


def mean_vectors(source_sql: str, key: str, scaled: bool = False) -> str:
    """Build SQL for the row count `n` and mean `vector` per key; `scaled` L2-normalizes inputs."""
    norm = "sqrt(list_dot_product(vector, vector))" if scaled else "1"
    return f"""
    SELECT {key}, max(n)::INT AS n, list(mean ORDER BY place) AS vector
    FROM (SELECT {key}, place, count(*) AS n, avg(x / size) AS mean
          FROM (SELECT {key}, size, unnest(vector) AS x, generate_subscripts(vector, 1) AS place
                FROM (SELECT *, {norm} AS size FROM ({source_sql})))
          GROUP BY ALL)
    GROUP BY ALL
    """


def composed_vectors(distinct_words_sql: str) -> str:
    """Build SQL that composes vectors from subwords for a query's out-of-vocabulary words."""
    subword_vectors = mean_vectors(
        f"FROM ({STORED_SUBWORDS}) SEMI JOIN wanted USING (piece)", "piece"
    )
    return f"""
    WITH unseen AS (FROM ({distinct_words_sql}) ANTI JOIN word_vectors USING (word)),
    wanted AS (SELECT word, unnest({pieces("word")}) AS piece FROM unseen)
    SELECT word, coalesce(n, 0) AS n_known_pieces, coalesce(vector, {_ZERO_VECTOR}) AS vector
    FROM unseen
    LEFT JOIN ({mean_vectors(f"FROM wanted JOIN ({subword_vectors}) USING (piece)", "word")})
    USING (word)
    """


def with_embeddings(source_sql: str, text_col: str) -> str:
    """Build SQL that adds a cleaned text column's embedding `vector` and `n_used` word count."""
    word_vectors = f"FROM occurrences JOIN lexicon USING (word) WHERE {IS_NONZERO}"
    return f"""
    WITH texts AS ({source_sql}),
    occurrences AS (
        SELECT {text_col}, unnest({words(text_col)}) AS word FROM (SELECT DISTINCT {text_col} FROM texts)),
    lexicon AS (
        {STORED_VECTORS} UNION ALL
        SELECT word, vector FROM ({composed_vectors("SELECT DISTINCT word FROM occurrences")}))
    SELECT texts.*, coalesce(n, 0) AS n_used, coalesce(vector, {_ZERO_VECTOR}) AS vector
    FROM texts LEFT JOIN ({mean_vectors(word_vectors, text_col, scaled=True)}) USING ({text_col})
    """


def top_k_matches(pairs_sql: str, query_col: str, item_col: str, k: int) -> str:
    """Build SQL for the top `k` pairs per query by cosine similarity, ranked in `rank_no`."""
    return f"""
    SELECT {query_col}, (row_number() OVER (
               PARTITION BY {query_col} ORDER BY round(cosine, 6) DESC, {item_col}))::INT AS rank_no,
           {item_col}, cosine
    FROM ({pairs_sql}) QUALIFY rank_no <= {k}
    """


LOADED_WORDS = f"""
SELECT source_table, loaded_at, unnest({words(clean_text_sql("raw_text"))}) AS word
FROM (SELECT 'products' AS source_table, product_name AS raw_text, loaded_at FROM products
      UNION ALL SELECT 'menu_searches', search_text, loaded_at FROM menu_searches
      UNION ALL SELECT 'nested_searches', search_text, loaded_at FROM nested_searches)
"""

UNSEEN_WORD_VECTORS = composed_vectors(f"SELECT DISTINCT word FROM ({LOADED_WORDS})")

SEARCH_VECTORS = with_embeddings(
    f"SELECT term, len({words('term')})::INT AS n_words FROM ({SEARCH_TERMS})", "term"
)

_WORD_PAIRS = f"""
SELECT probe.word, other.word AS similar_word,
       list_cosine_similarity(probe.vector, other.vector) AS cosine
FROM (FROM ({with_embeddings(f"{SEARCHED_WORDS} UNION SELECT 'aceite'", "word")}) WHERE {IS_NONZERO}) probe
JOIN (FROM ({STORED_VECTORS}) WHERE {IS_NONZERO}) other ON probe.word <> other.word
"""

SIMILAR_WORDS = top_k_matches(_WORD_PAIRS, "word", "similar_word", 10)

MODEL_VOCABULARY_COVERAGE = f"""
WITH loaded AS ({LOADED_WORDS}),
kinds AS (
    SELECT word, word IN (SELECT word FROM word_vectors) AS is_known,
           bool_or(piece IN (SELECT piece FROM ({STORED_SUBWORDS}))) AS has_piece
    FROM (SELECT word, unnest({pieces("word")}) AS piece FROM (SELECT DISTINCT word FROM loaded))
    GROUP BY word)
SELECT source_table, date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS n_words,
       count(*) FILTER (is_known) AS n_known,
       count(*) FILTER (NOT is_known AND has_piece) AS n_composed,
       count(*) FILTER (NOT is_known AND NOT has_piece) AS n_lost,
       count(DISTINCT word) FILTER (NOT is_known) AS n_distinct_unseen
FROM loaded JOIN kinds USING (word) GROUP BY ALL
"""
