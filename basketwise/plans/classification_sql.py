"""Reference SQL (DuckDB dialect) for the classification chain: rule
matching, the classified catalogue, bought and curated products, the audit
list and its reports.

The statements restate each job's result over the stored tables (registered
as views under their names), with global windows and correlated subqueries
where the Spark plans use partitioned windows and joins; the test suite
compares the two.
"""

from basketwise.plans.products_sql import LATEST_CTE

# Names read with blanks kept: trimmed, the text NA as null, '' kept.
NAMES_CTE = """
names AS (
    SELECT product, snapshot_year,
        CASE WHEN trim(vf_title) = 'NA' THEN NULL ELSE trim(vf_title) END AS vf_title,
        CASE WHEN trim(long_desc) = 'NA' THEN NULL ELSE trim(long_desc) END AS long_desc
    FROM product_names
)
"""

# Trailing run of bracketed groups of letters, marks, digits, underscores,
# white space or dots (RE2 spelling of the Unicode classes).
STRIP_EXPR = (
    "regexp_replace({c}, '(?:[\\p{{Z}}\\t\\n\\x0B\\f\\r\\x{{85}}]*\\("
    "[\\p{{L}}\\p{{M}}\\p{{Nd}}_\\p{{Z}}\\t\\n\\x0B\\f\\r\\x{{85}}.]+\\))+\\z', '')"
)

# Listings with their matching rules: the specific rules naming the
# listing's extended name if any exist, else the fallback rules.
RULE_MATCH_CONDITION = """
    r.market = li.market AND r.sub_market = li.sub_market
    AND CASE WHEN EXISTS (
            SELECT 1 FROM category_rules s
            WHERE s.extended IS NOT NULL AND s.market = li.market
              AND s.sub_market = li.sub_market AND s.extended = li.extended)
        THEN r.extended = li.extended ELSE r.extended IS NULL END
"""

# The classified catalogue, given a ``latest`` score table.
CATALOGUE_BODY_CTE = (
    NAMES_CTE
    + """,
listings AS (
    SELECT l.product, l.period, l.npm, l.hfss, m.product_desc, m.manufacturer, m.brand, m.trading_area,
        m.market, m.sub_market, m.extended, m.low_sugar, m.source_file
    FROM latest l LEFT JOIN product_master m ON m.product = l.product
),
matched AS (
    SELECT li.*, r.category, r.market AS r_market, r.sub_market AS r_sub_market, r.extended AS r_extended
    FROM listings li JOIN category_rules r ON """
    + RULE_MATCH_CONDITION
    + """
),
catalogue AS (
    SELECT x.product, x.period, x.npm, x.hfss, x.product_desc, x.manufacturer, x.brand, x.trading_area,
        x.market, x.sub_market, x.extended, x.low_sugar, x.category, n.vf_title, n.long_desc,
        """
    + STRIP_EXPR.format(c="n.long_desc")
    + """ AS prod_desc_no_size
    FROM matched x LEFT JOIN names n ON n.product = x.product AND n.snapshot_year = 2023
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, r.category, NULL, NULL, NULL
    FROM category_rules r
    WHERE NOT EXISTS (
        SELECT 1 FROM matched x
        WHERE x.category IS NOT DISTINCT FROM r.category AND x.r_market IS NOT DISTINCT FROM r.market
          AND x.r_sub_market IS NOT DISTINCT FROM r.sub_market AND x.r_extended IS NOT DISTINCT FROM r.extended)
)
"""
)

CATALOGUE_CTE = LATEST_CTE + "," + CATALOGUE_BODY_CTE

BOUGHT_COLUMNS = """prodcode, area, shop_level_2, shop_level_3, period, npm, hfss, product_desc, manufacturer,
    brand, trading_area, market, sub_market, extended, low_sugar, category, vf_title, long_desc, prod_desc_no_size"""

CURATED_COLUMNS = """prodcode, area, period, npm, hfss, product_desc, manufacturer, brand, trading_area,
    market, sub_market, extended, low_sugar, category, vf_title, prod_desc_no_size"""


# Review order: description, product, shops, then the other columns.
CONFLICT_ORDER = """prod_desc_no_size, prodcode, shop_level_2, shop_level_3, area, period, npm, hfss, product_desc,
    manufacturer, brand, trading_area, market, sub_market, extended, low_sugar, category, vf_title, long_desc"""


def _nulls_last(columns: str) -> str:
    return ", ".join(c.strip() + " NULLS LAST" for c in columns.split(","))


BOUGHT_CTE = (
    CATALOGUE_CTE
    + """,
bought AS (
    SELECT DISTINCT sp.prodcode, sp.area, sp.shop_level_2, sp.shop_level_3, c.period, c.npm, c.hfss,
        c.product_desc, c.manufacturer, c.brand, c.trading_area, c.market, c.sub_market, c.extended,
        c.low_sugar, c.category, c.vf_title, c.long_desc, c.prod_desc_no_size
    FROM shop_purchases sp JOIN catalogue c ON c.product = sp.prodcode
    WHERE sp.purchase_year = 2023
),
bought_kept AS (
    SELECT * FROM bought b
    WHERE NOT EXISTS (SELECT 1 FROM excluded_products e WHERE e.review_round = 1 AND e.prodcode = b.prodcode)
)
"""
)

CURATED_CTE = (
    BOUGHT_CTE
    + """,
curated AS (
    SELECT """
    + CURATED_COLUMNS
    + """ FROM (
        SELECT *, row_number() OVER (
            PARTITION BY category, hfss, prod_desc_no_size ORDER BY """
    + _nulls_last(CURATED_COLUMNS)
    + """) AS rn
        FROM bought_kept b
        WHERE NOT EXISTS (SELECT 1 FROM excluded_shops s WHERE s.shop_level_3 = b.shop_level_3)
    ) WHERE rn = 1
)
"""
)

AUDIT_CTE = (
    CURATED_CTE
    + """,
audit AS (
    SELECT prodcode, area, market, sub_market, extended, manufacturer, brand, vf_title,
        CASE WHEN category IN ('Chocolate Confectionery', 'Sugar Confectionery') THEN 'Confectionery'
             ELSE category END AS reg_cat,
        hfss, product_desc AS short_prod_desc, prod_desc_no_size AS long_prod_desc
    FROM curated c
    WHERE NOT EXISTS (SELECT 1 FROM excluded_products e WHERE e.review_round = 2 AND e.prodcode = c.prodcode)
)
"""
)

READ_NAMES_KEEP_BLANK_SQL = "WITH " + NAMES_CTE + "SELECT * FROM names"

STRIP_PACK_SIZE_SQL = (
    "WITH "
    + NAMES_CTE
    + "SELECT product, long_desc, "
    + STRIP_EXPR.format(c="long_desc")
    + " AS prod_desc_no_size FROM names WHERE snapshot_year = 2023"
)

NAMES_SNAPSHOT_DIFF_SQL = """
(SELECT '2022_only' AS side, * FROM (
    SELECT product, vf_title, long_desc FROM product_names WHERE snapshot_year = 2022
    EXCEPT ALL
    SELECT product, vf_title, long_desc FROM product_names WHERE snapshot_year = 2023))
UNION ALL
(SELECT '2023_only' AS side, * FROM (
    SELECT product, vf_title, long_desc FROM product_names WHERE snapshot_year = 2023
    EXCEPT ALL
    SELECT product, vf_title, long_desc FROM product_names WHERE snapshot_year = 2022))
"""

MATCH_CATEGORY_RULES_SQL = (
    """
SELECT li.product, li.source_file, li.market, li.sub_market, li.extended, r.category
FROM product_master li JOIN category_rules r ON """
    + RULE_MATCH_CONDITION
)

CLASSIFIED_CATALOGUE_SQL = "WITH " + CATALOGUE_CTE + "SELECT * FROM catalogue"

BOUGHT_PRODUCTS_SQL = "WITH " + BOUGHT_CTE + "SELECT * FROM bought"

FLAG_CONFLICTS_SQL = (
    "WITH "
    + BOUGHT_CTE
    + """,
ordered AS (
    SELECT *,
        lag(prod_desc_no_size) OVER w AS prev_desc, lag(hfss) OVER w AS prev_flag,
        lead(prod_desc_no_size) OVER w AS next_desc, lead(hfss) OVER w AS next_flag
    FROM bought WHERE prod_desc_no_size IS NOT NULL
    WINDOW w AS (ORDER BY """
    + _nulls_last(CONFLICT_ORDER)
    + """)
)
SELECT """
    + BOUGHT_COLUMNS
    + """ FROM ordered
WHERE (prev_desc = prod_desc_no_size AND prev_flag <> hfss)
   OR (next_desc = prod_desc_no_size AND next_flag <> hfss)
"""
)

FLAG_CONFLICT_GROUPS_SQL = (
    "WITH "
    + BOUGHT_CTE
    + """
SELECT * FROM bought b
WHERE prod_desc_no_size IS NOT NULL
  AND EXISTS (SELECT 1 FROM bought x WHERE x.prod_desc_no_size = b.prod_desc_no_size AND x.hfss = 0)
  AND EXISTS (SELECT 1 FROM bought x WHERE x.prod_desc_no_size = b.prod_desc_no_size AND x.hfss = 1)
"""
)

CURATED_PRODUCTS_SQL = "WITH " + CURATED_CTE + "SELECT * FROM curated"

SHOP_COVERAGE_SQL = (
    "WITH "
    + BOUGHT_CTE
    + """
SELECT 'shop_level_2' AS shop_level, shop_level_2 AS shop, count(*) AS n
FROM bought_kept WHERE shop_level_2 IS NOT NULL GROUP BY shop_level_2
UNION ALL
SELECT 'shop_level_3', shop_level_3, count(*) FROM bought_kept WHERE shop_level_3 IS NOT NULL GROUP BY shop_level_3
"""
)

RESIDUAL_DUPLICATES_SQL = (
    "WITH "
    + CURATED_CTE
    + """
SELECT * FROM curated c
WHERE prod_desc_no_size IS NOT NULL AND prod_desc_no_size <> ''
  AND (SELECT count(*) FROM curated x WHERE x.prod_desc_no_size = c.prod_desc_no_size) >= 2
"""
)

HFSS_AUDIT_RUN_SQL = "WITH " + AUDIT_CTE + "SELECT * FROM audit"

AUDIT_COLUMNS = (
    "prodcode",
    "area",
    "market",
    "sub_market",
    "extended",
    "manufacturer",
    "brand",
    "vf_title",
    "reg_cat",
    "hfss",
    "short_prod_desc",
    "long_prod_desc",
)


def _csv_field(c: str) -> str:
    s = f"CAST({c} AS VARCHAR)"
    return (
        f"CASE WHEN {c} IS NULL THEN 'NA' "
        f"WHEN regexp_matches({s}, '[,\"\\r\\n]') THEN '\"' || replace({s}, '\"', '\"\"') || '\"' "
        f"ELSE {s} END"
    )


EXPORT_AUDIT_CSV_SQL = (
    "WITH "
    + AUDIT_CTE
    + """,
body AS (
    SELECT row_number() OVER (ORDER BY long_prod_desc NULLS LAST, prodcode NULLS LAST, """
    + ", ".join(f"{c} NULLS LAST" for c in AUDIT_COLUMNS if c not in ("long_prod_desc", "prodcode"))
    + """) + 1 AS line_no,
        """
    + " || ',' || ".join(_csv_field(c) for c in AUDIT_COLUMNS)
    + """ AS line
    FROM audit
)
SELECT CAST(1 AS BIGINT) AS line_no, '"""
    + ",".join(AUDIT_COLUMNS)
    + """' AS line
UNION ALL
SELECT CAST(line_no AS BIGINT), line FROM body
"""
)

BRAND_PRODUCTS_SQL = (
    "WITH " + CURATED_CTE + "SELECT * FROM curated WHERE brand IS NOT NULL AND regexp_matches(brand, 'Crisps')"
)

BRAND_FLAG_SHARE_SQL = (
    "WITH "
    + CURATED_CTE
    + """
SELECT brand,
    round_even(100.0 * count(*) FILTER (WHERE hfss = 1) / nullif(count(hfss), 0), 0) AS pct
FROM curated WHERE brand IS NOT NULL GROUP BY brand
"""
)

BRAND_FLAG_CROSSTAB_SQL = (
    "WITH "
    + CURATED_CTE
    + """,
known AS (SELECT brand, hfss FROM curated WHERE brand IS NOT NULL AND hfss IS NOT NULL),
cells AS (
    SELECT b.brand, f.hfss,
        (SELECT count(*) FROM known k WHERE k.brand = b.brand AND k.hfss = f.hfss) AS freq
    FROM (SELECT DISTINCT brand FROM known) b, (SELECT DISTINCT hfss FROM known) f
)
SELECT brand, hfss, freq,
    round_even(100.0 * freq / sum(freq) OVER (PARTITION BY brand), 0) AS pct
FROM cells
"""
)

CATEGORY_SUMMARY_SQL = (
    "WITH "
    + CURATED_CTE
    + """
SELECT category,
    CAST(round_even(count(*), -2) AS BIGINT) AS n_rounded,
    count(*) FILTER (WHERE hfss = 0) AS n_flag0,
    count(*) FILTER (WHERE hfss = 1) AS n_flag1,
    round_even(100.0 * count(*) FILTER (WHERE hfss = 0)
        / nullif(count(*) FILTER (WHERE hfss = 0) + count(*) FILTER (WHERE hfss = 1), 0), 0) AS pct_flag0,
    round_even(100.0 * count(*) FILTER (WHERE hfss = 1)
        / nullif(count(*) FILTER (WHERE hfss = 0) + count(*) FILTER (WHERE hfss = 1), 0), 0) AS pct_flag1
FROM curated WHERE category IS NOT NULL GROUP BY category
"""
)

CATALOGUE_PROFILE_SQL = (
    "WITH "
    + CATALOGUE_CTE
    + """
SELECT count(*) AS n_rows,
    count(*) FILTER (WHERE hfss = 1) AS n_flagged,
    100.0 * count(*) FILTER (WHERE hfss = 1) / nullif(count(hfss), 0) AS pct_flagged,
    count(*) FILTER (WHERE long_desc = '') AS n_blank,
    100.0 * count(*) FILTER (WHERE long_desc = '') / nullif(count(*), 0) AS pct_blank
FROM catalogue
"""
)

UNCLASSIFIED_PRODUCTS_SQL = (
    "WITH "
    + LATEST_CTE
    + """
SELECT li.product, li.source_file, li.market, li.sub_market, li.extended, l.hfss
FROM product_master li JOIN latest l ON l.product = li.product
WHERE NOT EXISTS (SELECT 1 FROM category_rules r WHERE """
    + RULE_MATCH_CONDITION
    + ")"
)

UNUSED_CATEGORY_RULES_SQL = (
    "WITH "
    + LATEST_CTE
    + """,
scored AS (SELECT li.* FROM product_master li WHERE li.product IN (SELECT product FROM latest))
SELECT category, market, sub_market, extended, count(*) AS copies
FROM category_rules r
WHERE NOT EXISTS (SELECT 1 FROM scored li WHERE """
    + RULE_MATCH_CONDITION
    + """)
GROUP BY ALL
"""
)

RULE_TABLE_CHECK_SQL = """
WITH copies AS (
    SELECT category, market, sub_market, extended, count(*) AS c FROM category_rules GROUP BY ALL
)
SELECT market, sub_market,
    CAST(sum(c) AS BIGINT) AS rules,
    CAST(sum(c - 1) AS BIGINT) AS repeated,
    CAST(coalesce(sum(c) FILTER (WHERE extended IS NOT NULL), 0) AS BIGINT) AS specific,
    bool_or(extended IS NULL) AS has_fallback,
    count(DISTINCT category) AS categories
FROM copies GROUP BY market, sub_market
"""

EXCLUSION_IMPACT_SQL = (
    "WITH "
    + CURATED_CTE
    + """
SELECT e.prodcode, e.review_round, count(*) AS listed,
    (SELECT count(*) FROM bought b WHERE b.prodcode = e.prodcode) AS bought_rows,
    CASE WHEN e.review_round = 2 THEN (SELECT count(*) FROM curated c WHERE c.prodcode = e.prodcode) END
        AS curated_rows
FROM excluded_products e GROUP BY e.prodcode, e.review_round
"""
)

SHOP_EXCLUSION_IMPACT_SQL = (
    "WITH "
    + BOUGHT_CTE
    + """
SELECT s.shop_level_3, (SELECT count(*) FROM bought_kept b WHERE b.shop_level_3 = s.shop_level_3) AS n_rows
FROM (SELECT DISTINCT shop_level_3 FROM excluded_shops) s
"""
)

NPM_DISTRIBUTION_BY_CATEGORY_SQL = (
    "WITH "
    + CATALOGUE_CTE
    + """,
per_product AS (SELECT DISTINCT category, product, npm, hfss FROM catalogue WHERE product IS NOT NULL)
SELECT category, count(DISTINCT product) AS products, min(npm) AS min_npm, max(npm) AS max_npm,
    avg(npm) AS mean_npm, count(DISTINCT product) FILTER (WHERE hfss = 1) AS flagged
FROM per_product GROUP BY category
"""
)
