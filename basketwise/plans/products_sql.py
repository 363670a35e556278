"""Reference SQL (DuckDB dialect) for the product jobs: current scores,
decoded hierarchies, score history and master checks.

Each statement restates its job's result in plain SQL over the stored tables
registered as views under their names, independently of the Spark plans; the
test suite compares the two.
"""

from basketwise.plans.linkage_sql import DISTINCT_LINES_CTE, LINKAGE_RUN_CTE, LINKED_LINES_CTE

# The current score per product: greatest non-null period, then smallest file_row.
LATEST_CTE = """
latest AS (
    SELECT product, period, npm, hfss, file_row FROM (
        SELECT *, row_number() OVER (PARTITION BY product ORDER BY period DESC, file_row ASC) AS rn
        FROM npm_scores WHERE period IS NOT NULL
    ) WHERE rn = 1
)
"""

# Hierarchy names per level, trimmed.
CODES_CTE = """
codes AS (SELECT DISTINCT code_level, code, trim(name) AS name FROM hierarchy_codes)
"""

LATEST_SCORE_PER_PRODUCT_SQL = "WITH " + LATEST_CTE + "SELECT * FROM latest"

PRODUCT_SCORE_LOOKUP_SQL = (
    "WITH "
    + LINKAGE_RUN_CTE
    + ","
    + CODES_CTE
    + """,
hier AS (
    SELECT DISTINCT prodcode, area, market, mktsector, submkt, extended FROM linkrun WHERE prodcode IS NOT NULL
),
pairs AS (
    SELECT s.product, s.period, s.npm, s.hfss, s.file_row,
        h.area AS area_code, h.market AS market_code, h.mktsector AS sector_code,
        h.submkt AS submarket_code, h.extended AS extended_code,
        a.name AS area_name, m.name AS market_name, se.name AS sector_name,
        sm.name AS submarket_name, e.name AS extended_name
    FROM hier h
    JOIN npm_scores s ON s.product = h.prodcode AND s.period IS NOT NULL
    LEFT JOIN codes a ON a.code_level = 'area' AND a.code = h.area
    LEFT JOIN codes m ON m.code_level = 'market' AND m.code = h.market
    LEFT JOIN codes se ON se.code_level = 'sector' AND se.code = h.mktsector
    LEFT JOIN codes sm ON sm.code_level = 'submarket' AND sm.code = h.submkt
    LEFT JOIN codes e ON e.code_level = 'extended' AND e.code = h.extended
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product
        ORDER BY period DESC, extended_code ASC NULLS LAST, file_row,
            area_code NULLS LAST, market_code NULLS LAST, sector_code NULLS LAST, submarket_code NULLS LAST,
            area_name NULLS LAST, market_name NULLS LAST, sector_name NULLS LAST,
            submarket_name NULLS LAST, extended_name NULLS LAST) AS rn
    FROM pairs
)
SELECT product, period, npm, hfss, area_code, market_code, sector_code, submarket_code, extended_code,
    area_name, market_name, sector_name, submarket_name, extended_name
FROM ranked WHERE rn = 1
"""
)

DUPLICATE_HIERARCHY_ROWS_SQL = (
    "WITH "
    + LINKAGE_RUN_CTE
    + """
SELECT prodcode, area, market, mktsector, submkt, extended, count(*) AS copies
FROM linkrun GROUP BY ALL HAVING count(*) >= 2
"""
)

DECODE_PURCHASE_HIERARCHY_SQL = (
    "WITH "
    + DISTINCT_LINES_CTE
    + ","
    + CODES_CTE
    + """
SELECT d.source_file, d.line_no, d.prodcode,
    a.name AS area_name, m.name AS market_name, se.name AS sector_name,
    sm.name AS submarket_name, e.name AS extended_name
FROM dlines d
LEFT JOIN codes a ON a.code_level = 'area' AND a.code = d.area
LEFT JOIN codes m ON m.code_level = 'market' AND m.code = d.market
LEFT JOIN codes se ON se.code_level = 'sector' AND se.code = d.mktsector
LEFT JOIN codes sm ON sm.code_level = 'submarket' AND sm.code = d.submkt
LEFT JOIN codes e ON e.code_level = 'extended' AND e.code = d.extended
"""
)

UNKNOWN_HIERARCHY_CODES_SQL = (
    "WITH "
    + DISTINCT_LINES_CTE
    + """,
stacked AS (
    SELECT 'area' AS code_level, area AS code FROM dlines
    UNION ALL SELECT 'market', market FROM dlines
    UNION ALL SELECT 'sector', mktsector FROM dlines
    UNION ALL SELECT 'submarket', submkt FROM dlines
    UNION ALL SELECT 'extended', extended FROM dlines
)
SELECT code_level, code, count(*) AS lines FROM stacked s
WHERE code IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM hierarchy_codes h WHERE h.code_level = s.code_level AND h.code = s.code)
GROUP BY code_level, code
"""
)

SCORE_FLAG_CHANGES_SQL = """
WITH rows AS (
    SELECT product, hfss, period, file_row,
        lag(hfss) OVER (PARTITION BY product ORDER BY period, file_row) AS prev
    FROM npm_scores WHERE period IS NOT NULL AND hfss IS NOT NULL
)
SELECT product, count(*) AS scored_rows,
    CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> hfss) AS BIGINT) AS changes,
    arg_min(hfss, (period, file_row)) AS first_flag,
    arg_max(hfss, (period, file_row)) AS last_flag
FROM rows GROUP BY product
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> hfss) >= 1
"""

MASTER_HIERARCHY_CONFLICTS_SQL = """
SELECT product, count(*) AS listings,
    count(DISTINCT (trading_area, market, sub_market, extended)) AS hierarchies,
    count(DISTINCT source_file) AS files
FROM product_master GROUP BY product HAVING count(*) >= 2
"""

UNSCORED_PURCHASED_PRODUCTS_SQL = (
    "WITH "
    + LINKED_LINES_CTE
    + """
SELECT prodcode, count(*) AS lines, count(DISTINCT hhdnum) AS households
FROM linked l
WHERE prodcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM npm_scores s WHERE s.product = l.prodcode)
GROUP BY prodcode
"""
)

SCORE_COVERAGE_BY_MARKET_SQL = (
    "WITH "
    + LINKED_LINES_CTE
    + ","
    + LATEST_CTE
    + """,
pairs AS (SELECT DISTINCT market, prodcode FROM linked)
SELECT market, count(prodcode) AS products,
    count(prodcode) FILTER (WHERE prodcode IN (SELECT product FROM latest)) AS scored,
    CASE WHEN count(prodcode) = 0 THEN NULL
         ELSE count(prodcode) FILTER (WHERE prodcode IN (SELECT product FROM latest)) / count(prodcode) END
        AS coverage
FROM pairs GROUP BY market
"""
)
