"""Reference SQL (DuckDB dialect) for the spend, reach and HFSS-share
reports over linked purchase lines.

Each statement restates its report over the stored tables (registered as
views under their names), independently of the Spark plans; the test suite
compares the two.  Sums over no contributing value are 0, matching the
reports' "a null adds nothing".
"""

from basketwise.plans.classification_sql import CATALOGUE_BODY_CTE
from basketwise.plans.linkage_sql import LINKED_LINES_CTE
from basketwise.plans.products_sql import LATEST_CTE

# Linked lines with weighted spend ``ws`` and the product's current ``flag``.
FLAGGED_CTE = (
    LINKED_LINES_CTE
    + ","
    + LATEST_CTE
    + """,
flagged AS (
    SELECT k.*, k.amtspent * k.grossupfact AS ws, l.hfss AS flag
    FROM linked k LEFT JOIN latest l ON l.product = k.prodcode
)
"""
)

SHARE_MEASURES = """
    coalesce(sum(ws), 0.0) AS weighted_spend,
    coalesce(sum(ws) FILTER (WHERE flag IS NOT NULL), 0.0) AS scored_spend,
    coalesce(sum(ws) FILTER (WHERE flag = 1), 0.0) AS hfss_spend,
    coalesce(sum(ws) FILTER (WHERE flag = 1), 0.0)
        / nullif(coalesce(sum(ws) FILTER (WHERE flag IS NOT NULL), 0.0), 0.0) AS hfss_share
"""

HFSS_SPEND_SHARE_BY_YEAR_SQL = "WITH " + FLAGGED_CTE + "SELECT year, " + SHARE_MEASURES + " FROM flagged GROUP BY year"

HOUSEHOLD_HFSS_SHARE_SQL = (
    "WITH "
    + FLAGGED_CTE
    + """
SELECT year, hhdnum, count(*) AS lines,
    coalesce(sum(amtspent), 0.0) AS spend,
    coalesce(sum(amtspent) FILTER (WHERE flag IS NOT NULL), 0.0) AS scored_spend,
    coalesce(sum(amtspent) FILTER (WHERE flag = 1), 0.0) AS hfss_spend,
    coalesce(sum(amtspent) FILTER (WHERE flag = 1), 0.0)
        / nullif(coalesce(sum(amtspent) FILTER (WHERE flag IS NOT NULL), 0.0), 0.0) AS hfss_share
FROM flagged GROUP BY year, hhdnum
"""
)

WEEKLY_HFSS_SHARE_SQL = (
    "WITH "
    + FLAGGED_CTE
    + "SELECT weeknum, count(*) AS lines, "
    + SHARE_MEASURES
    + " FROM flagged WHERE weeknum IS NOT NULL GROUP BY weeknum"
)

MARKET_WEEKLY_SPEND_SQL = (
    "WITH "
    + LINKED_LINES_CTE
    + """,
names AS (SELECT code, min(trim(name)) AS market_name FROM hierarchy_codes WHERE code_level = 'market' GROUP BY code)
SELECT k.market, n.market_name, k.weeknum, count(*) AS lines,
    coalesce(sum(pcksbought * grossupfact), 0.0) AS packs,
    coalesce(sum(amtspent * grossupfact), 0.0) AS spend,
    coalesce(sum(volume * grossupfact), 0.0) AS volume
FROM linked k LEFT JOIN names n ON n.code = k.market
GROUP BY k.market, n.market_name, k.weeknum
"""
)

HFSS_PROMO_SHARE_SQL = (
    "WITH "
    + FLAGGED_CTE
    + """
SELECT year, CASE WHEN promcode IS NULL THEN NULL ELSE NOT regexp_full_match(promcode, '0+') END AS on_promotion,
    count(*) AS lines, """
    + SHARE_MEASURES
    + " FROM flagged GROUP BY ALL"
)

REGION_HFSS_SHARE_SQL = (
    "WITH "
    + FLAGGED_CTE
    + """,
regions AS (
    SELECT panel_year, panel_id, min(CASE WHEN trim(region) <> '' THEN trim(region) END) AS region
    FROM panel_households WHERE panel_id IS NOT NULL GROUP BY panel_year, panel_id
)
SELECT f.year, r.region, count(DISTINCT f.hhdnum) AS households, count(*) AS lines, """
    + SHARE_MEASURES
    + """
FROM flagged f LEFT JOIN regions r ON r.panel_year = f.year AND r.panel_id = f.hhdnum
GROUP BY f.year, r.region
"""
)

TOP_HFSS_PRODUCTS_BY_SPEND_SQL = (
    "WITH "
    + FLAGGED_CTE
    + """,
per_product AS (
    SELECT year, prodcode, coalesce(sum(ws), 0.0) AS weighted_spend FROM flagged WHERE flag = 1 GROUP BY year, prodcode
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY weighted_spend DESC, prodcode ASC) AS position
    FROM per_product
)
SELECT year, CAST(position AS INTEGER) AS position, prodcode, weighted_spend FROM ranked WHERE position <= 10
"""
)

MARKET_PENETRATION_SQL = (
    "WITH "
    + LINKED_LINES_CTE
    + """,
weights AS (
    SELECT panel_year, panel_id, max(weight) AS w FROM panel_households
    WHERE panel_id IS NOT NULL GROUP BY panel_year, panel_id
),
totals AS (SELECT panel_year, sum(w) AS total FROM weights GROUP BY panel_year),
buyers AS (SELECT DISTINCT year, market, hhdnum FROM linked WHERE market IS NOT NULL)
SELECT b.year, b.market, count(*) AS buyers, sum(w.w) AS buyer_weight, sum(w.w) / nullif(t.total, 0) AS penetration
FROM buyers b
LEFT JOIN weights w ON w.panel_year = b.year AND w.panel_id = b.hhdnum
LEFT JOIN totals t ON t.panel_year = b.year
GROUP BY b.year, b.market, t.total
"""
)

SHOP_GROUP_HFSS_SHARE_SQL = (
    "WITH "
    + LATEST_CTE
    + """
SELECT s.shop_level_2, count(*) AS n_rows, count(l.hfss) AS scored_rows,
    count(*) FILTER (WHERE l.hfss = 1) AS hfss_rows,
    coalesce(sum(s.spend), 0.0) AS spend,
    coalesce(sum(s.spend) FILTER (WHERE l.hfss = 1), 0.0) AS hfss_spend,
    CAST(count(*) FILTER (WHERE l.hfss = 1) AS DOUBLE) / nullif(count(l.hfss), 0) AS hfss_row_share
FROM shop_purchases s LEFT JOIN latest l ON l.product = s.prodcode
WHERE s.purchase_year = 2023
GROUP BY s.shop_level_2
"""
)

BRAND_SPEND_SHARE_SQL = (
    "WITH "
    + FLAGGED_CTE
    + """,
brands AS (SELECT product, min(brand) AS brand FROM product_master WHERE brand IS NOT NULL GROUP BY product),
totals AS (SELECT year, coalesce(sum(ws), 0.0) AS total FROM flagged GROUP BY year)
SELECT f.year, b.brand, coalesce(sum(f.ws), 0.0) AS weighted_spend,
    coalesce(sum(f.ws) FILTER (WHERE f.flag = 1), 0.0) AS hfss_spend,
    coalesce(sum(f.ws), 0.0) / nullif(t.total, 0.0) AS share
FROM flagged f JOIN brands b ON b.product = f.prodcode JOIN totals t ON t.year = f.year
GROUP BY f.year, b.brand, t.total
"""
)

CATEGORY_WEIGHTED_SPEND_SQL = (
    "WITH "
    + FLAGGED_CTE
    + ","
    + CATALOGUE_BODY_CTE
    + """,
cats AS (SELECT DISTINCT product, category FROM catalogue WHERE product IS NOT NULL)
SELECT f.year, c.category, f.flag AS hfss, count(*) AS lines, coalesce(sum(f.ws), 0.0) AS weighted_spend
FROM flagged f JOIN cats c ON c.product = f.prodcode
GROUP BY f.year, c.category, f.flag
"""
)

HOUSEHOLD_PURCHASE_SUMMARY_SQL = (
    "WITH "
    + LINKED_LINES_CTE
    + """
SELECT year, hhdnum, count(*) AS lines, count(DISTINCT weeknum) AS weeks, count(DISTINCT prodcode) AS products,
    coalesce(sum(pcksbought), 0.0) AS packs, coalesce(sum(amtspent), 0.0) AS spend
FROM linked GROUP BY year, hhdnum
"""
)

WEEKLY_PANEL_ACTIVITY_SQL = (
    "WITH "
    + LINKED_LINES_CTE
    + """
SELECT weeknum, count(DISTINCT hhdnum) AS households, count(*) AS lines,
    count(*) / count(DISTINCT hhdnum) AS lines_per_household
FROM linked WHERE weeknum IS NOT NULL GROUP BY weeknum
"""
)

NEW_PRODUCTS_2023_SQL = (
    "WITH "
    + LINKED_LINES_CTE
    + ","
    + LATEST_CTE
    + """
SELECT k.prodcode, count(*) AS lines, count(DISTINCT k.hhdnum) AS households, min(k.weeknum) AS first_week,
    any_value(l.hfss) AS hfss
FROM linked k LEFT JOIN latest l ON l.product = k.prodcode
WHERE k.year = 2023 AND k.prodcode IS NOT NULL
  AND k.prodcode NOT IN (SELECT prodcode FROM linked WHERE year = 2022 AND prodcode IS NOT NULL)
GROUP BY k.prodcode
"""
)

CATEGORY_PROMO_MIX_SQL = (
    "WITH "
    + FLAGGED_CTE
    + ","
    + CATALOGUE_BODY_CTE
    + """,
cats AS (SELECT DISTINCT product, category FROM catalogue WHERE product IS NOT NULL)
SELECT c.category, f.flag AS hfss, coalesce(sum(f.ws), 0.0) AS weighted_spend,
    coalesce(sum(f.ws) FILTER (WHERE NOT regexp_full_match(f.promcode, '0+')), 0.0) AS promo_spend,
    coalesce(sum(f.ws) FILTER (WHERE NOT regexp_full_match(f.promcode, '0+')), 0.0)
        / nullif(coalesce(sum(f.ws), 0.0), 0.0) AS promo_share
FROM flagged f JOIN cats c ON c.product = f.prodcode
WHERE f.promcode IS NOT NULL
GROUP BY c.category, f.flag
"""
)

HOUSEHOLD_HFSS_TREND_SQL = (
    "WITH "
    + FLAGGED_CTE
    + """,
shares AS (
    SELECT hhdnum, year, coalesce(sum(ws) FILTER (WHERE flag = 1), 0.0) / nullif(sum(ws), 0.0) AS share
    FROM flagged WHERE flag IS NOT NULL GROUP BY hhdnum, year
),
stayed AS (
    SELECT panel_id FROM panel_households WHERE panel_id IS NOT NULL AND panel_year = 2022
    INTERSECT
    SELECT panel_id FROM panel_households WHERE panel_year = 2023
)
SELECT p.panel_id, a.share AS share_2022, b.share AS share_2023, round(b.share - a.share, 6) AS change
FROM stayed p
LEFT JOIN shares a ON a.hhdnum = p.panel_id AND a.year = 2022
LEFT JOIN shares b ON b.hhdnum = p.panel_id AND b.year = 2023
"""
)

PUBLISHABLE_HFSS_SPEND_SQL = (
    "WITH "
    + FLAGGED_CTE
    + ","
    + CATALOGUE_BODY_CTE
    + """,
cats AS (SELECT DISTINCT product, category FROM catalogue WHERE product IS NOT NULL),
regions AS (
    SELECT panel_year, panel_id, min(CASE WHEN trim(region) <> '' THEN trim(region) END) AS region
    FROM panel_households WHERE panel_id IS NOT NULL GROUP BY panel_year, panel_id
),
placed AS (SELECT f.*, r.region FROM flagged f LEFT JOIN regions r ON r.panel_year = f.year AND r.panel_id = f.hhdnum),
rows AS (
    SELECT p.*, c.category, false AS all_categories FROM placed p JOIN cats c ON c.product = p.prodcode
    UNION ALL
    SELECT p.*, NULL, true FROM placed p WHERE p.prodcode IN (SELECT product FROM cats)
),
both_ways AS (
    SELECT *, false AS all_regions FROM rows
    UNION ALL
    SELECT * REPLACE (NULL AS region), true FROM rows
),
cells AS (
    SELECT year, all_regions, region, all_categories, category, count(DISTINCT hhdnum) AS n, """
    + SHARE_MEASURES
    + """
    FROM both_ways GROUP BY ALL
)
SELECT year, all_regions, region, all_categories, category, n < 10 AS hidden,
    CASE WHEN n >= 10 THEN n END AS households,
    CASE WHEN n >= 10 THEN weighted_spend END AS weighted_spend,
    CASE WHEN n >= 10 THEN hfss_share END AS hfss_share
FROM cells
"""
)
