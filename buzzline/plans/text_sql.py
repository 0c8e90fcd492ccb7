"""Expected-result SQL (DuckDB dialect) for the term statistics of comments."""

from buzzline.plans.forum_sql import CURRENT_COMMENTS, _epoch, _day, _month


def _terms(c: str) -> str:
    """Terms of a text: NFC form, lower case, maximal runs of letters or numbers."""
    return f"regexp_extract_all(lower(nfc_normalize({c})), '[\\p{{L}}\\p{{N}}]+')"


TERM_ROWS = f"""
{CURRENT_COMMENTS},
tc AS (SELECT id, community, s, body FROM (SELECT *, {_epoch('created_utc')} AS s FROM cur_comments)
       WHERE s IS NOT NULL AND body IS NOT NULL AND body NOT IN ('[removed]', '[deleted]')),
tr AS (SELECT id, community, {_month('s')} AS year_month, unnest({_terms('body')}) AS term FROM tc)
"""

TOP_TERMS_MONTHLY = f"""
WITH {TERM_ROWS},
pt AS (SELECT community, year_month, term, count(*) AS n_occurrences, count(DISTINCT id) AS n_comments
       FROM tr GROUP BY ALL),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY community, year_month
                                          ORDER BY n_occurrences DESC, term) AS INTEGER) AS rank FROM pt)
SELECT community, year_month, rank, term, n_occurrences, n_comments FROM rk WHERE rank <= 20
"""

APPROX_TOP_TERMS_EXACT = f"""
WITH {TERM_ROWS},
c AS (SELECT year_month, term, count(*) AS n FROM tr GROUP BY ALL),
t AS (SELECT year_month, sum(n) AS total FROM c GROUP BY ALL)
SELECT c.year_month, c.term, c.n, t.total FROM c JOIN t USING (year_month)
"""

MENTION_BASE = f"""
{CURRENT_COMMENTS},
mb AS (SELECT id, {_day('s')} AS day, {_terms('body')} AS t
       FROM (SELECT *, {_epoch('created_utc')} AS s FROM cur_comments) WHERE s IS NOT NULL AND body IS NOT NULL),
kw AS (SELECT DISTINCT array_to_string({_terms('keyword')}, ' ') AS keyword FROM trend_series
       WHERE len({_terms('keyword')}) > 0)
"""

KEYWORD_MENTION_COMMENTS = "WITH " + MENTION_BASE + " SELECT mb.id, mb.day, c.body FROM mb JOIN cur_comments c USING (id)"

RISING_TERMS_WEEKLY = f"""
WITH {TERM_ROWS},
weeks AS (SELECT id, community, CAST(date_trunc('week', {_day('s')}) AS DATE) AS w FROM tc),
totals AS (SELECT community, w, count(*) AS n FROM weeks GROUP BY ALL),
uses AS (SELECT community, w, term, count(DISTINCT id) AS n FROM tr JOIN weeks USING (id, community) GROUP BY ALL),
bases AS (SELECT t.community, t.w, t.n, sum(p.n) AS base FROM totals t
          JOIN totals p ON p.community = t.community AND p.w < t.w AND p.w >= t.w - 28 GROUP BY ALL),
earlier AS (SELECT u.community, u.w, u.term, u.n, coalesce(sum(p.n), 0) AS base FROM uses u
            LEFT JOIN uses p ON p.community = u.community AND p.term = u.term AND p.w < u.w AND p.w >= u.w - 28
            WHERE u.n >= 5 GROUP BY ALL)
SELECT u.community, u.w AS week_start, u.term, u.n AS n_comments, u.n / b.n AS share, u.base / b.base AS base_share
FROM earlier u JOIN bases b USING (community, w) WHERE u.n * b.base >= 3 * u.base * b.n
"""

SUBTREND_PHRASES_MONTHLY = f"""
WITH {TERM_ROWS},
lists AS (SELECT id, community, {_month('s')} AS year_month, {_terms('body')} AS t FROM tc),
totals AS (SELECT community, year_month, count(*) AS total FROM lists GROUP BY ALL),
starts AS (SELECT *, unnest(range(1, len(t) + 1)) AS i FROM lists),
phrases AS (SELECT DISTINCT id, community, year_month, array_to_string(t[i:i + k - 1], ' ') AS phrase
            FROM starts, (VALUES (2), (3), (4), (5)) AS lengths(k) WHERE i + k - 1 <= len(t)),
frequent AS (SELECT community, year_month, phrase, count(*) AS n, any_value(total) AS total
             FROM phrases JOIN totals USING (community, year_month) GROUP BY community, year_month, phrase
             HAVING count(*) >= 5 AND count(*) * 1000 >= 5 * any_value(total)),
keywords AS (SELECT DISTINCT array_to_string({_terms('keyword')}, ' ') AS keyword FROM trend_series)
SELECT community, year_month, phrase, n AS n_comments, n / total AS share, phrase IN (FROM keywords) AS tracked
FROM frequent f WHERE NOT EXISTS (
    SELECT 1 FROM frequent l WHERE l.community = f.community AND l.year_month = f.year_month AND l.n = f.n
    AND l.phrase <> f.phrase AND contains(' ' || l.phrase || ' ', ' ' || f.phrase || ' '))
"""
