"""Reference SQL (DuckDB dialect) for the parsing, linkage, file-quality and
panel jobs, over the stored tables registered as views under their names.

The statements restate each job's result in plain SQL, independently of the
Spark plans, and the test suite compares the two.  Shared pieces are common
table expressions that the statements below splice together.
"""

# Parsed purchase lines, one row per stored line (repeats kept).
PARSED_CTE = r"""
_text AS (
    SELECT source_file, line_no, record, regexp_replace(record, chr(13) || '$', '') AS t
    FROM purchase_lines
),
_fields AS (
    SELECT source_file, line_no, record,
        TRY_CAST(regexp_extract(source_file, '(?:^|[^0-9])([0-9]{4})(?:[^0-9]|$)', 1) AS INTEGER) AS year,
        length(t) AS n_chars,
        nullif(nullif(trim(substr(t, 1, 6)), ''), 'NA') AS hhdnum,
        nullif(nullif(trim(substr(t, 11, 6)), ''), 'NA') AS prodcode,
        nullif(nullif(trim(substr(t, 17, 3)), ''), 'NA') AS shopcode,
        nullif(nullif(trim(substr(t, 28, 6)), ''), 'NA') AS weeknum,
        nullif(nullif(trim(substr(t, 34, 1)), ''), 'NA') AS daynum,
        nullif(nullif(trim(substr(t, 48, 17)), ''), 'NA') AS barcode,
        nullif(nullif(trim(substr(t, 86, 8)), ''), 'NA') AS pcksbought,
        nullif(nullif(trim(substr(t, 94, 8)), ''), 'NA') AS amtspent,
        nullif(nullif(trim(substr(t, 102, 11)), ''), 'NA') AS volume,
        nullif(nullif(trim(substr(t, 126, 11)), ''), 'NA') AS grossupfact,
        nullif(nullif(trim(substr(t, 145, 4)), ''), 'NA') AS promcode,
        nullif(nullif(trim(substr(t, 149, 7)), ''), 'NA') AS purchnum,
        nullif(nullif(trim(substr(t, 192, 3)), ''), 'NA') AS validfield,
        nullif(nullif(trim(substr(t, 201, 4)), ''), 'NA') AS area,
        nullif(nullif(trim(substr(t, 205, 4)), ''), 'NA') AS market,
        nullif(nullif(trim(substr(t, 209, 4)), ''), 'NA') AS mktsector,
        nullif(nullif(trim(substr(t, 213, 4)), ''), 'NA') AS submkt,
        nullif(nullif(trim(substr(t, 217, 4)), ''), 'NA') AS extended,
        nullif(nullif(trim(substr(t, 225, 10)), ''), 'NA') AS purchdate
    FROM _text
),
parsed AS (
    SELECT source_file, line_no, year, record, n_chars,
        CASE WHEN regexp_full_match(hhdnum, '[+-]?[0-9]+') THEN TRY_CAST(hhdnum AS BIGINT) END AS hhdnum,
        CASE WHEN regexp_full_match(prodcode, '[+-]?[0-9]+') THEN TRY_CAST(prodcode AS BIGINT) END AS prodcode,
        CASE WHEN regexp_full_match(shopcode, '[+-]?[0-9]+') THEN TRY_CAST(shopcode AS BIGINT) END AS shopcode,
        CASE WHEN regexp_full_match(weeknum, '[+-]?[0-9]+') THEN TRY_CAST(weeknum AS INTEGER) END AS weeknum,
        CASE WHEN regexp_full_match(daynum, '[+-]?[0-9]+') THEN TRY_CAST(daynum AS INTEGER) END AS daynum,
        barcode,
        CASE WHEN regexp_full_match(pcksbought, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(pcksbought AS DOUBLE) END AS pcksbought,
        CASE WHEN regexp_full_match(amtspent, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(amtspent AS DOUBLE) END AS amtspent,
        CASE WHEN regexp_full_match(volume, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(volume AS DOUBLE) END AS volume,
        CASE WHEN regexp_full_match(grossupfact, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(grossupfact AS DOUBLE) END AS grossupfact,
        promcode,
        CASE WHEN regexp_full_match(purchnum, '[+-]?[0-9]+') THEN TRY_CAST(purchnum AS BIGINT) END AS purchnum,
        validfield,
        CASE WHEN regexp_full_match(area, '[+-]?[0-9]+') THEN TRY_CAST(area AS BIGINT) END AS area,
        CASE WHEN regexp_full_match(market, '[+-]?[0-9]+') THEN TRY_CAST(market AS BIGINT) END AS market,
        CASE WHEN regexp_full_match(mktsector, '[+-]?[0-9]+') THEN TRY_CAST(mktsector AS BIGINT) END AS mktsector,
        CASE WHEN regexp_full_match(submkt, '[+-]?[0-9]+') THEN TRY_CAST(submkt AS BIGINT) END AS submkt,
        CASE WHEN regexp_full_match(extended, '[+-]?[0-9]+') THEN TRY_CAST(extended AS BIGINT) END AS extended,
        CASE WHEN regexp_full_match(purchdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(purchdate AS DATE) END AS purchdate
    FROM _fields
)
"""

FIELDS = """prodcode, shopcode, weeknum, daynum, barcode, pcksbought, amtspent, volume, grossupfact,
    promcode, purchnum, validfield, area, market, mktsector, submkt, extended, purchdate"""

# One row per delivered position.
DISTINCT_LINES_CTE = (
    PARSED_CTE
    + """,
dlines AS (
    SELECT DISTINCT source_file, line_no, year, hhdnum, """
    + FIELDS
    + """
    FROM parsed
)
"""
)

# Distinct lines of households in that year's panel (non-null hhdnum).
LINKED_LINES_CTE = (
    DISTINCT_LINES_CTE
    + """,
linked AS (
    SELECT d.* FROM dlines d
    WHERE d.hhdnum IS NOT NULL
      AND EXISTS (SELECT 1 FROM panel_households p WHERE p.panel_year = d.year AND p.panel_id = d.hhdnum)
)
"""
)

# Every pairing of a distinct line with a panel row of its year, null-safe.
LINKAGE_RUN_CTE = (
    DISTINCT_LINES_CTE
    + """,
linkrun AS (
    SELECT p.panel_id, p.panel_year, p.region, p.household_size, p.income_band, p.life_stage, p.weight,
        d.source_file, d.line_no, """
    + ", ".join("d." + f.strip() for f in FIELDS.split(","))
    + """
    FROM dlines d JOIN panel_households p
      ON p.panel_year = d.year AND p.panel_id IS NOT DISTINCT FROM d.hhdnum
)
"""
)

PARSE_PURCHASE_RECORDS_SQL = (
    "WITH "
    + PARSED_CTE
    + "SELECT source_file, line_no, year, hhdnum, "
    + FIELDS
    + " FROM parsed"
)

PURCHASE_LINKAGE_RUN_SQL = "WITH " + LINKAGE_RUN_CTE + "SELECT * FROM linkrun"

VALIDATE_PURCHASE_RECORDS_SQL = (
    "WITH "
    + PARSED_CTE
    + """
SELECT source_file, line_no,
    CASE WHEN n_chars < 234 THEN 'short_line'
         WHEN hhdnum IS NULL THEN 'bad_household'
         WHEN prodcode IS NULL THEN 'bad_product'
         WHEN purchdate IS NULL THEN 'bad_date'
         WHEN pcksbought IS NULL OR amtspent IS NULL THEN 'bad_quantity' END AS reason,
    record
FROM parsed
WHERE n_chars < 234 OR hhdnum IS NULL OR prodcode IS NULL OR purchdate IS NULL
   OR pcksbought IS NULL OR amtspent IS NULL
"""
)

DEDUPE_PURCHASE_DELIVERIES_SQL = """
SELECT source_file, line_no, min(record) AS record, count(*) AS copies
FROM purchase_lines GROUP BY source_file, line_no
"""

LATE_PURCHASE_LINES_SQL = (
    "WITH "
    + DISTINCT_LINES_CTE
    + """
SELECT source_file, line_no, year, purchdate, hhdnum, prodcode
FROM dlines WHERE purchdate IS NOT NULL AND year(purchdate) <> year
"""
)

PURCHASE_FILE_QUALITY_SQL = (
    "WITH "
    + PARSED_CTE
    + """,
pos AS (
    SELECT source_file, line_no, count(*) AS copies, any_value(year) AS year,
        any_value(CASE WHEN n_chars < 234 THEN 'short_line'
             WHEN hhdnum IS NULL THEN 'bad_household'
             WHEN prodcode IS NULL THEN 'bad_product'
             WHEN purchdate IS NULL THEN 'bad_date'
             WHEN pcksbought IS NULL OR amtspent IS NULL THEN 'bad_quantity' END) AS reason,
        bool_or(purchdate IS NOT NULL AND year(purchdate) <> year) AS late,
        any_value(hhdnum) AS hhdnum
    FROM parsed GROUP BY source_file, line_no
)
SELECT source_file,
    CAST(sum(copies) AS BIGINT) AS n_rows,
    count(*) AS lines,
    CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
    count(*) FILTER (WHERE reason = 'short_line') AS short_line,
    count(*) FILTER (WHERE reason = 'bad_household') AS bad_household,
    count(*) FILTER (WHERE reason = 'bad_product') AS bad_product,
    count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
    count(*) FILTER (WHERE reason = 'bad_quantity') AS bad_quantity,
    count(*) FILTER (WHERE late) AS late,
    count(*) FILTER (WHERE NOT EXISTS (
        SELECT 1 FROM panel_households p
        WHERE p.panel_year = pos.year AND p.panel_id IS NOT DISTINCT FROM pos.hhdnum)) AS orphan
FROM pos GROUP BY source_file
"""
)

ORPHAN_HOUSEHOLDS_SQL = (
    "WITH "
    + DISTINCT_LINES_CTE
    + """
SELECT DISTINCT year, hhdnum FROM dlines d
WHERE year IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM panel_households p WHERE p.panel_year = d.year AND p.panel_id IS NOT DISTINCT FROM d.hhdnum)
"""
)

LINKAGE_AUDIT_SQL = (
    "WITH "
    + LINKAGE_RUN_CTE
    + """,
years AS (SELECT DISTINCT year FROM dlines WHERE year IS NOT NULL),
orphan_lines AS (
    SELECT d.year, d.hhdnum FROM dlines d WHERE NOT EXISTS (
        SELECT 1 FROM panel_households p WHERE p.panel_year = d.year AND p.panel_id IS NOT DISTINCT FROM d.hhdnum)
)
SELECT y.year,
    (SELECT count(*) FROM dlines d WHERE d.year = y.year) AS lines,
    (SELECT count(*) FROM linkrun l WHERE l.panel_year = y.year) AS linked_rows,
    (SELECT count(DISTINCT coalesce(CAST(hhdnum AS VARCHAR), '<null>')) FROM dlines d WHERE d.year = y.year)
        AS purchase_households,
    (SELECT count(DISTINCT coalesce(CAST(panel_id AS VARCHAR), '<null>')) FROM panel_households p
        WHERE p.panel_year = y.year) AS panel_households,
    (SELECT count(DISTINCT coalesce(CAST(hhdnum AS VARCHAR), '<null>')) FROM orphan_lines o WHERE o.year = y.year)
        AS orphan_households,
    (SELECT count(*) FROM orphan_lines o WHERE o.year = y.year) AS orphan_lines
FROM years y
"""
)

CLEAN_PANEL_SQL = """
SELECT panel_id, panel_year,
    CASE WHEN trim(region) IN ('', 'NA') THEN NULL ELSE trim(region) END AS region,
    household_size,
    CASE WHEN trim(income_band) IN ('', 'NA') THEN NULL ELSE trim(income_band) END AS income_band,
    CASE WHEN trim(life_stage) IN ('', 'NA') THEN NULL ELSE trim(life_stage) END AS life_stage,
    weight
FROM panel_households
"""

PANEL_PROFILE_SQL = (
    """
WITH cleaned AS (SELECT DISTINCT * FROM ("""
    + CLEAN_PANEL_SQL
    + """))
SELECT panel_year, region, life_stage,
    count(DISTINCT panel_id) AS households,
    coalesce(sum(weight) FILTER (WHERE panel_id IS NOT NULL), 0.0) AS weight
FROM cleaned GROUP BY panel_year, region, life_stage
"""
)

PANEL_CHURN_SQL = """
WITH a AS (SELECT DISTINCT panel_id FROM panel_households WHERE panel_year = 2022 AND panel_id IS NOT NULL),
     b AS (SELECT DISTINCT panel_id FROM panel_households WHERE panel_year = 2023 AND panel_id IS NOT NULL)
SELECT 'both' AS status, (SELECT count(*) FROM a WHERE panel_id IN (SELECT panel_id FROM b)) AS households
UNION ALL
SELECT 'left', (SELECT count(*) FROM a WHERE panel_id NOT IN (SELECT panel_id FROM b))
UNION ALL
SELECT 'joined', (SELECT count(*) FROM b WHERE panel_id NOT IN (SELECT panel_id FROM a))
"""

# The parsed purchase table after every file has been loaded once.
LOAD_PURCHASE_FILES_INCREMENTAL_SQL = (
    "WITH "
    + DISTINCT_LINES_CTE
    + "SELECT source_file, line_no, year, hhdnum, "
    + FIELDS
    + " FROM dlines"
)
