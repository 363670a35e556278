"""Reference SQL (DuckDB dialect) for changes between the years and for reporting
spells; the test suite compares it with the jobs."""

from basketwise.plans.classification_sql import CATALOGUE_BODY_CTE
from basketwise.plans.linkage_sql import LINKED_LINES_CTE
from basketwise.plans.products_sql import LATEST_CTE

HOUSEHOLD_REPORTING_SPELLS_SQL = (
    "WITH "
    + LINKED_LINES_CTE
    + """,
days AS (SELECT hhdnum, purchdate AS d, count(*) AS n FROM linked WHERE purchdate IS NOT NULL GROUP BY ALL),
gaps AS (SELECT *, date_diff('day', lag(d) OVER w, d) AS gap FROM days WINDOW w AS (PARTITION BY hhdnum ORDER BY d)),
numbered AS (SELECT *, count(*) FILTER (WHERE gap > 28) OVER (PARTITION BY hhdnum ORDER BY d) AS spell FROM gaps)
SELECT hhdnum, min(d) AS first_date, max(d) AS last_date, count(*) AS purchase_days, sum(n)::bigint AS lines,
    nullif(arg_min(coalesce(gap, -1), d), -1) AS gap_days
FROM numbered GROUP BY hhdnum, spell
"""
)

REFORMULATION_EFFECT_SQL = (
    "WITH "
    + LINKED_LINES_CTE
    + ","
    + LATEST_CTE
    + ","
    + CATALOGUE_BODY_CTE
    + """,
lines AS (
    SELECT year, prodcode, amtspent * grossupfact AS ws, (
        SELECT arg_min(struct_pack(h := s.hfss), (CASE WHEN s.period <= year(purchdate) * 100 + month(purchdate) THEN -s.period ELSE s.period END, s.file_row))
        FROM npm_scores s WHERE s.product = k.prodcode AND s.period IS NOT NULL).h AS flag
    FROM linked k WHERE purchdate IS NOT NULL AND amtspent * grossupfact > 0
),
cats AS (
    SELECT DISTINCT product, category FROM catalogue WHERE product IS NOT NULL
    UNION ALL SELECT DISTINCT prodcode, NULL FROM lines
),
p AS (
    SELECT c.category, prodcode, year, sum(ws) AS s, sum(ws * (flag = 1)::int) / sum(ws) AS h
    FROM lines JOIN cats c ON c.product = prodcode WHERE flag IS NOT NULL GROUP BY ALL
),
w AS (SELECT *, s / sum(s) OVER (PARTITION BY category, year) AS w FROM p),
m AS (
    SELECT category, sum(w * h) FILTER (WHERE year = 2022) AS a, sum(w * h) FILTER (WHERE year = 2023) AS b, (a + b) / 2 AS mid FROM w GROUP BY category
),
j AS (
    SELECT coalesce(x.category, y.category) AS category, x.w AS w1, x.h AS h1, y.w AS w2, y.h AS h2
    FROM (SELECT * FROM w WHERE year = 2022) x FULL JOIN (SELECT * FROM w WHERE year = 2023) y
    ON x.prodcode = y.prodcode AND x.category IS NOT DISTINCT FROM y.category
)
SELECT m.category, CASE WHEN mid IS NOT NULL THEN round(a, 8) END AS share_2022, CASE WHEN mid IS NOT NULL THEN round(b, 8) END AS share_2023,
    CASE WHEN mid IS NOT NULL THEN round(coalesce(sum((w1 + w2) / 2 * (h2 - h1)), 0), 8) END AS reformulated,
    CASE WHEN mid IS NOT NULL THEN round(coalesce(sum(((h1 + h2) / 2 - mid) * (w2 - w1)), 0), 8) END AS switched,
    CASE WHEN mid IS NOT NULL THEN round(coalesce(sum(w2 * (h2 - mid)) FILTER (WHERE w1 IS NULL), 0)
        - coalesce(sum(w1 * (h1 - mid)) FILTER (WHERE w2 IS NULL), 0), 8) END AS range_change
FROM j JOIN m ON m.category IS NOT DISTINCT FROM j.category GROUP BY m.category, a, b, mid
"""
)
