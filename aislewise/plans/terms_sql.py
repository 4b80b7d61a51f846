"""DuckDB SQL equivalents of the search term jobs for the default period."""

from aislewise.functions.text_sql import with_search_term, words
from aislewise.plans.catalog_sql import CORPUS_WORD_COUNTS
from aislewise.plans.funnel_sql import VERTICAL_VISITS
from aislewise.plans.study_sql import VERTICAL_VISIT_KEY, UNIFIED_SEARCHES, VISIT_KEY

ALL_SEARCH_TEXTS = """
SELECT search_text, true AS is_menu FROM menu_searches
UNION ALL SELECT search_text, false FROM nested_searches
"""

SEARCH_TERMS = f"""
SELECT term, count(*) FILTER (is_menu) AS n_menu, count(*) FILTER (NOT is_menu) AS n_nested,
       count(DISTINCT search_text) AS n_spellings
FROM {with_search_term(ALL_SEARCH_TEXTS)} WHERE term IS NOT NULL GROUP BY ALL
"""

SEARCHED_WORDS = (
    f"SELECT DISTINCT unnest({words('term')}) AS word FROM ({SEARCH_TERMS})"
)

LOGGED_TERMS = f"FROM {with_search_term(UNIFIED_SEARCHES)} WHERE term IS NOT NULL"

TRENDING_TERMS = f"""
WITH weekly AS (
    SELECT date_trunc('week', search_date)::DATE AS week_start, term,
           count(DISTINCT visitor_id) AS n_visitors
    FROM ({LOGGED_TERMS})
    WHERE search_date BETWEEN DATE '2022-09-05' AND DATE '2022-10-30' GROUP BY ALL),
gains AS (
    SELECT this.*, coalesce(earlier.n_visitors, 0) AS n_previous,
           this.n_visitors - n_previous AS gain
    FROM weekly this
    LEFT JOIN weekly earlier
      ON earlier.term = this.term AND earlier.week_start = this.week_start - 7)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, term))::INT AS rank_no,
       term, n_visitors, n_previous, gain
FROM gains WHERE gain > 0 AND week_start > DATE '2022-09-05' QUALIFY rank_no <= 10
"""

TERM_CONVERSION = f"""
SELECT vertical, term, count(*) AS n_stops, count(*) FILTER (clicked) AS n_clicked,
       count(*) FILTER (carted) AS n_carted, count(*) FILTER (paid) AS n_transacted,
       n_carted / n_stops AS cart_rate
FROM ({VERTICAL_VISITS})
JOIN (SELECT DISTINCT search_date AS session_date, {VISIT_KEY}, vertical, term FROM ({LOGGED_TERMS}))
USING ({VERTICAL_VISIT_KEY})
GROUP BY vertical, term
"""

SEARCH_REFORMULATIONS = f"""
WITH steps AS (
    SELECT DISTINCT {VISIT_KEY}, search_ts, term FROM {with_search_term("FROM menu_searches")}
    WHERE COLUMNS(['visitor_id', 'visit_id', 'platform', 'search_ts', 'term']) IS NOT NULL),
neighbours AS (
    SELECT {VISIT_KEY}, term AS from_term,
           lead(term) OVER (PARTITION BY {VISIT_KEY} ORDER BY search_ts, term) AS to_term
    FROM steps)
SELECT from_term, to_term, count(*) AS n_rewrites, count(DISTINCT ({VISIT_KEY})) AS n_visits,
       count(*) / sum(count(*)) OVER (PARTITION BY from_term) AS rewrite_share
FROM neighbours WHERE from_term <> to_term GROUP BY from_term, to_term
"""

SPELLING_SUGGESTIONS = f"""
WITH known AS ({CORPUS_WORD_COUNTS}),
typed AS (FROM ({SEARCHED_WORDS}) ANTI JOIN known USING (word) WHERE length(word) >= 4)
SELECT typed.word, known.word AS suggestion,
       levenshtein(typed.word, known.word)::INT AS n_edits, n_occurrences
FROM typed JOIN known ON abs(length(typed.word) - length(known.word)) <= 2
WHERE n_edits <= 2
QUALIFY row_number() OVER (
    PARTITION BY typed.word ORDER BY n_edits, n_occurrences DESC, suggestion) = 1
"""
