"""Reference SQL (DuckDB dialect) for households' responses; the test suite compares
it with the jobs."""

from basketwise.plans.classification_sql import CATALOGUE_BODY_CTE
from basketwise.plans.spend_sql import FLAGGED_CTE

CATEGORY_LINES_CTE = (
    FLAGGED_CTE
    + ","
    + CATALOGUE_BODY_CTE
    + """,
cats AS (SELECT DISTINCT product, category FROM catalogue WHERE product IS NOT NULL),
placed AS (SELECT f.*, c.category FROM flagged f JOIN cats c ON c.product = f.prodcode)
"""
)

PROMOTION_STOCKPILING_SQL = (
    "WITH "
    + CATEGORY_LINES_CTE
    + """,
purchases AS (
    SELECT hhdnum, category, purchdate, coalesce(sum(pcksbought), 0) AS packs,
        coalesce(bool_or(NOT regexp_full_match(promcode, '0+')), false) AS promoted
    FROM placed WHERE purchdate IS NOT NULL GROUP BY ALL
),
waits AS (
    SELECT *, date_diff('day', purchdate, lead(purchdate) OVER (PARTITION BY hhdnum, category ORDER BY purchdate)) AS days FROM purchases
),
households AS (
    SELECT category, hhdnum,
        avg(packs) FILTER (WHERE promoted) - avg(packs) FILTER (WHERE NOT promoted) AS packs,
        avg(days) FILTER (WHERE promoted) - avg(days) FILTER (WHERE NOT promoted) AS days
    FROM waits WHERE days IS NOT NULL GROUP BY ALL
)
SELECT category, count(*) AS households, round(avg(packs), 8) AS extra_packs, round(avg(days), 8) AS extra_days
FROM households WHERE days IS NOT NULL GROUP BY category
"""
)

CATEGORY_SWITCHING_SQL = (
    "WITH "
    + CATEGORY_LINES_CTE
    + """,
changes AS (
    SELECT hhdnum, category, flag, coalesce(sum(ws) FILTER (WHERE year = 2023), 0) - coalesce(sum(ws) FILTER (WHERE year = 2022), 0) AS change
    FROM placed
    WHERE hhdnum IN (SELECT panel_id FROM panel_households WHERE panel_year = 2022) AND hhdnum IN (SELECT panel_id FROM panel_households WHERE panel_year = 2023)
    GROUP BY ALL
),
sums AS (
    SELECT hhdnum, coalesce(-sum(change) FILTER (WHERE change < 0), 0) AS l, coalesce(sum(change) FILTER (WHERE change > 0), 0) AS g FROM changes GROUP BY hhdnum
),
moves AS (
    SELECT a.category AS from_category, a.flag AS from_hfss, b.category AS to_category, b.flag AS to_hfss, -a.change * b.change / greatest(l, g) AS spend
    FROM changes a JOIN changes b USING (hhdnum) JOIN sums USING (hhdnum) WHERE a.change < 0 AND b.change > 0
    UNION ALL
    SELECT category, flag, NULL, NULL, -change * (1 - g / l) FROM changes JOIN sums USING (hhdnum) WHERE change < 0 AND l > g
    UNION ALL
    SELECT NULL, NULL, category, flag, change * (1 - l / g) FROM changes JOIN sums USING (hhdnum) WHERE change > 0 AND g > l
)
SELECT from_category, from_hfss, to_category, to_hfss, count(*) AS households, sum(spend) AS spend
FROM moves WHERE spend >= 0.01 GROUP BY ALL
"""
)

# A household's share of each month, which the policy's effect is fitted to.
HOUSEHOLD_MONTH_SHARES_SQL = (
    "WITH "
    + FLAGGED_CTE
    + """,
regions AS (SELECT panel_id, min(trim(region)) AS region FROM panel_households WHERE trim(region) <> '' GROUP BY panel_id)
SELECT hhdnum, region, year(purchdate) * 100 + month(purchdate) AS month, coalesce(sum(amtspent) FILTER (WHERE flag = 1), 0) / sum(amtspent) AS share
FROM flagged JOIN regions ON panel_id = hhdnum
WHERE purchdate IS NOT NULL AND flag IS NOT NULL GROUP BY ALL HAVING sum(amtspent) > 0
"""
)
