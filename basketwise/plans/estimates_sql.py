"""Reference SQL (DuckDB dialect) for the estimates that SQL can state; the test
suite compares it with the jobs."""

from basketwise.plans.classification_sql import BOUGHT_CTE, CATALOGUE_BODY_CTE
from basketwise.plans.spend_sql import FLAGGED_CTE

CATEGORY_TREND_BREAK_SQL = (
    "WITH "
    + FLAGGED_CTE
    + ","
    + CATALOGUE_BODY_CTE
    + """,
cats AS (SELECT DISTINCT product, category FROM catalogue WHERE product IS NOT NULL),
weekly AS (
    SELECT c.category, 53 * (f.weeknum // 100 - 2022) + f.weeknum % 100 - 54 AS since,
        coalesce(sum(ws) FILTER (WHERE flag = 1), 0.0) / nullif(coalesce(sum(ws) FILTER (WHERE flag IS NOT NULL), 0.0), 0.0) AS share
    FROM flagged f JOIN cats c ON c.product = f.prodcode
    WHERE f.weeknum // 100 IN (2022, 2023) AND f.weeknum % 100 BETWEEN 1 AND 53
    GROUP BY ALL
),
fitted AS (
    SELECT category, count(*) FILTER (WHERE since < 0) AS weeks_before, count(*) FILTER (WHERE since >= 0) AS weeks_after,
        regr_slope(share, since) FILTER (WHERE since < 0) AS s0, regr_intercept(share, since) FILTER (WHERE since < 0) AS i0,
        regr_slope(share, since) FILTER (WHERE since >= 0) AS s1, regr_intercept(share, since) FILTER (WHERE since >= 0) AS i1
    FROM weekly WHERE share IS NOT NULL GROUP BY category
)
SELECT category, weeks_before, weeks_after,
    CASE WHEN weeks_before > 1 AND weeks_after > 1 THEN round(i1 - i0, 8) END AS level_change,
    CASE WHEN weeks_before > 1 AND weeks_after > 1 THEN round(s1 - s0, 8) END AS slope_change
FROM fitted
"""
)

SIMILAR_DESCRIPTION_CONFLICTS_SQL = (
    "WITH "
    + BOUGHT_CTE
    + r""",
texts AS (
    SELECT prod_desc_no_size AS d, min(prodcode) AS p, min(hfss) = 0 AS lo, max(hfss) = 1 AS hi,
        list_distinct(regexp_extract_all(lower(prod_desc_no_size), '[\p{L}\p{M}\p{Nd}]+')) AS w
    FROM bought WHERE prod_desc_no_size IS NOT NULL AND hfss IS NOT NULL GROUP BY 1
),
pairs AS (
    SELECT a.d AS desc_a, b.d AS desc_b, len(list_intersect(a.w, b.w)) AS n, len(a.w) + len(b.w) AS m, a.p AS prodcode_a, b.p AS prodcode_b
    FROM texts a JOIN texts b ON a.d < b.d AND ((a.lo AND b.hi) OR (a.hi AND b.lo)) WHERE len(a.w) > 0 AND len(b.w) > 0
)
SELECT desc_a, desc_b, n / (m - n) AS similarity, prodcode_a, prodcode_b FROM pairs WHERE n / (m - n) >= 0.75
"""
)
