"""DuckDB SQL for the exact results of the cohort demand jobs in the default period."""

from aislewise.functions.text_sql import with_search_term, words
from aislewise.plans.catalog_sql import CURRENT_PRODUCTS
from aislewise.plans.index_sql import CATEGORY_CENTROIDS
from aislewise.plans.study_sql import COHORT_SEARCHES, ENGAGED_COHORT, USER_BASE
from aislewise.plans.terms_sql import LOGGED_TERMS
from aislewise.plans.words_sql import IS_NONZERO, SEARCH_VECTORS, top_k_matches

COHORT_TERMS = f"FROM {with_search_term(COHORT_SEARCHES)} WHERE term IS NOT NULL"

SEARCHES_PER_USER = f"""
WITH searches AS (
    SELECT *, count(term) OVER (PARTITION BY user_id, term) AS uses
    FROM {with_search_term(COHORT_SEARCHES)})
SELECT user_id, count(uses) AS n_searches, count(DISTINCT vertical) AS n_verticals,
       count(DISTINCT term) AS n_terms, first(term ORDER BY uses DESC, term) AS top_term
FROM ({ENGAGED_COHORT}) LEFT JOIN searches USING (user_id) GROUP BY ALL
"""

COHORT_TOP_TERMS = f"""
SELECT country, vertical, (row_number() OVER (
           PARTITION BY country, vertical ORDER BY n_users DESC, n_searches DESC, term
       ))::INT AS rank_no,
       term, n_users, n_searches
FROM (SELECT country, vertical, term, count(DISTINCT user_id) AS n_users, count(*) AS n_searches
      FROM ({COHORT_TERMS}) GROUP BY ALL)
QUALIFY rank_no <= 20
"""

COHORT_DISTINCTIVE_TERMS = f"""
WITH uses AS (
    SELECT term, if(user_id IN ({ENGAGED_COHORT}), user_id, NULL) AS member,
           if(user_id IN (SELECT user_id FROM ({USER_BASE}) WHERE qc_in_period = 1), user_id, NULL)
               AS buyer
    FROM ({LOGGED_TERMS}))
SELECT term, count(DISTINCT member) AS n_members, count(DISTINCT buyer) AS n_buyers,
       ((n_members + 1) / (SELECT count(DISTINCT member) + 2 FROM uses))
       / ((n_buyers + 1) / (SELECT count(DISTINCT buyer) + 2 FROM uses)) AS lift
FROM uses WHERE coalesce(member, buyer) IS NOT NULL GROUP BY term
"""

COHORT_UNMET_DEMAND = f"""
WITH names AS (SELECT country_id, {words("clean_text")} AS name_words FROM ({CURRENT_PRODUCTS}))
SELECT country, vertical, term, count(DISTINCT user_id) AS n_users, count(*) AS n_searches
FROM ({COHORT_TERMS}) JOIN countries USING (country)
WHERE NOT EXISTS (
    FROM names
    WHERE names.country_id = countries.country_id
      AND list_has_all(name_words, string_split(term, ' ')))
GROUP BY ALL
"""

_CATEGORY_PAIRS = f"""
SELECT term, category_path, list_cosine_similarity(typed.vector, centre.vector) AS cosine
FROM (FROM ({SEARCH_VECTORS}) WHERE {IS_NONZERO}) typed,
     (FROM ({CATEGORY_CENTROIDS}) WHERE {IS_NONZERO}) centre
"""

COHORT_CATEGORY_DEMAND = f"""
SELECT vertical, category_path, count(*) AS n_searches, count(DISTINCT user_id) AS n_users,
       avg(cosine) AS mean_cosine
FROM ({COHORT_TERMS})
JOIN ({top_k_matches(_CATEGORY_PAIRS, "term", "category_path", 1)}) USING (term)
GROUP BY ALL
"""
