"""Jobs that start from delivered text files instead of prepared tables.

Purchases lie in one folder per delivery, whose names say what the files
themselves do not::

    panel_year=2023/delivered_at=2023-07-04 00%3A00%3A00/file_id=7/file_name=purchases.txt/<text>

Attributes lie under one root: ``panel/panel_<year>.csv``, ``attributes/*.txt``
(code lookups), ``scores/npm.csv``, ``master/*``, ``names/products_2023.csv`` and
``rules/categories.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwise.plans.classification import MASTER_COLUMNS, NAMES_YEAR, PURCHASE_YEAR, Inputs, run_hfss_audit
from basketwise.plans.common import latest_scores
from basketwise.plans.spend import on_promotion
from basketwise.session import new_output_path
from basketwise.sources import tables as T
from basketwise.sources.delimited import read_by_header, read_delimited
from basketwise.sources.fixed_width import parse_fixed_width
from basketwise.sources.master_folder import read_master_folder
from basketwise.sources.text_files import POSITION, number_lines, with_positions

DELIVERY_COLUMNS = "panel_year int, delivered_at timestamp, file_id bigint, file_name string"
PANEL_YEARS = (2022, 2023)

# Code column of a purchase, its lookup file and the names that the file gives.
LOOKUPS = (
    ("area", "area.txt", ("area_name",)),
    ("market", "market.txt", ("market_name",)),
    ("mktsector", "mktsect.txt", ("sector_name",)),
    ("submkt", "submark.txt", ("submarket_name",)),
    ("extended", "extended.txt", ("extended_name",)),
    ("shopcode", "shop.txt", ("shop_level_2", "shop_level_3")),
)
LOOKUP_NAMES = tuple(name for _, _, names in LOOKUPS for name in names)
PURCHASE_VALUES = ("prodcode", "weeknum", "purchdate", "pcksbought", "amtspent", "grossupfact", "promcode")
PARSED_FIELDS = ("hhdnum", *PURCHASE_VALUES, *(code for code, _, _ in LOOKUPS))

# Names of the master columns in the headers of delivered master files.
MASTER_HEADERS = {
    "product": "Product", "product_desc": "Product Desc", "manufacturer": "Manufacturer", "brand": "Brand",
    "trading_area": "Trading Area", "market": "Market", "sub_market": "Sub Market", "extended": "Extended", "low_sugar": "Low Sugar",
}


def _stored(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def delivered_lines(spark: SparkSession, purchases: str, out_path: str) -> DataFrame:
    """Parsed lines of the latest delivery of each file, numbered from 1.

    The text is read and parsed once, by as many tasks as it has splits."""
    text = with_positions(spark.read.schema(f"value string, {DELIVERY_COLUMNS}").text(purchases))
    keep = ("panel_year", "delivered_at", "file_id", "file_name", *POSITION)
    lines = _stored(parse_fixed_width(text, record_col="value", keep=keep, fields=PARSED_FIELDS), out_path)
    deliveries = lines.select("file_name", "delivered_at", "file_id").distinct()
    latest = deliveries.groupBy("file_name").agg(F.max(F.struct("delivered_at", "file_id")).alias("last")).select("last.file_id")
    return number_lines(lines.join(latest, "file_id", "left_semi")).withColumnRenamed("panel_year", "year")


def delivered_panel(spark: SparkSession, attributes: str, years: tuple[int, ...] = PANEL_YEARS) -> DataFrame:
    """Households of all years' panel files; a repeated row stays repeated."""
    panel = None
    for year in years:
        rows = read_by_header(spark, f"{attributes}/panel/panel_{year}.csv", "panel_id bigint, region string, weight double")
        rows = rows.withColumn("panel_year", F.lit(year))
        panel = rows if panel is None else panel.unionByName(rows)
    return panel


def delivered_scores(spark: SparkSession, attributes: str, out_path: str) -> DataFrame:
    """The score history, ``file_row`` being the line's place after the header."""
    schema = "product bigint, period int, npm int, hfss int"
    return number_lines(_stored(read_by_header(spark, f"{attributes}/scores/npm.csv", schema, positions=True), out_path), "file_row")


def link_delivered(spark: SparkSession, purchases: str, attributes: str, out_path: str) -> DataFrame:
    """Purchases of panel households with region, weight, the names behind their
    codes and the product's current flag, stored by year in ``out_path``/linked.

    Missing household numbers match missing panel ids, and a household listed
    twice pairs twice.  Unknown codes and unscored products give null."""
    lines = delivered_lines(spark, purchases, f"{out_path}/lines")
    panel = delivered_panel(spark, attributes)
    linked = lines.join(panel, (lines["year"] == panel["panel_year"]) & lines["hhdnum"].eqNullSafe(panel["panel_id"]))
    for code, file, names in LOOKUPS:
        schema = StructType.fromDDL(", ".join(["__code bigint", *(f"{n} string" for n in names)]))
        lookup = read_delimited(spark, f"{attributes}/attributes/{file}", schema, sep="|", header=False)
        linked = linked.join(lookup, linked[code] == lookup["__code"], "left").drop("__code")
    flags = latest_scores(delivered_scores(spark, attributes, f"{out_path}/scores")).select(F.col("product").alias("__product"), "hfss")
    linked = linked.join(flags, F.col("prodcode") == F.col("__product"), "left")
    columns = ("year", "file_name", "line_no", "panel_id", "region", "weight", *PURCHASE_VALUES, *LOOKUP_NAMES, "hfss")
    return _stored(linked.select(*columns), f"{out_path}/linked", ("year",))


def audit_delivered(spark: SparkSession, purchases: str, attributes: str, excluded_products: DataFrame, excluded_shops: DataFrame) -> DataFrame:
    """The audit list of regulated products bought in 2023, from delivered text.

    The files become the tables that the classification reads; it then runs
    as on prepared tables and also writes its two CSV reports."""
    out_path = new_output_path(spark, "audit_delivered_files")
    linked = link_delivered(spark, purchases, attributes, out_path)
    bought = linked.where(F.col("year") == PURCHASE_YEAR).select(
        "prodcode", F.col("year").alias("purchase_year"), F.col("area_name").alias("area"), "shop_level_2", "shop_level_3"
    )
    master = read_master_folder(spark, f"{attributes}/master/*", list(MASTER_HEADERS.values()))
    names = read_by_header(
        spark, f"{attributes}/names/products_2023.csv", "product bigint, vf_title string, long_desc string",
        {"long_desc": "PRODUCT_LONG_DESC"}, keep_blank=True,
    )
    prepared = {
        T.SHOP_PURCHASES: bought,
        T.NPM_SCORES: delivered_scores(spark, attributes, f"{out_path}/score_lines"),
        T.PRODUCT_MASTER: master.select(
            F.col(MASTER_HEADERS["product"]).try_cast("bigint").alias("product"),
            *[F.col(MASTER_HEADERS[c]).alias(c) for c in MASTER_COLUMNS], "source_file",
        ),
        T.PRODUCT_NAMES: names.withColumn("snapshot_year", F.lit(NAMES_YEAR)),
        T.CATEGORY_RULES: read_by_header(
            spark, f"{attributes}/rules/categories.csv", "category string, market string, sub_market string, extended string"
        ),
        T.EXCLUDED_PRODUCTS: excluded_products,
        T.EXCLUDED_SHOPS: excluded_shops,
    }
    for name, table in prepared.items():
        _stored(table, f"{out_path}/tables/{name}.parquet")
    return run_hfss_audit(spark, Inputs(spark, f"{out_path}/tables"), f"{out_path}/audit").audit


# Price reports over linked purchases ---------------------------------------


def priced_lines(linked: DataFrame) -> DataFrame:
    """Lines with a market, product, spend, packs and factor, each line once
    however often its household is listed, with weighted value and quantity."""
    needed = ("market_name", "prodcode", "amtspent", "pcksbought", "grossupfact")
    lines = linked.dropna(subset=list(needed)).select("year", "file_name", "line_no", "hfss", "promcode", *needed).distinct()
    factor = F.col("grossupfact")
    return lines.withColumns({"value": F.col("amtspent") * factor, "quantity": F.col("pcksbought") * factor})


def price_index(linked: DataFrame, first: int = 2022, second: int = 2023) -> DataFrame:
    """Prices of ``second`` where those of ``first`` are 100, per market and flag,
    over products bought in both years and weighted by what was spent on them."""
    sums = [
        F.sum(F.when(F.col("year") == year, F.col(c))).alias(f"{c}_{year}") for year in (first, second) for c in ("value", "quantity")
    ]
    products = priced_lines(linked).groupBy("market_name", "prodcode", "hfss").agg(*sums)
    v1, q1, v2, q2 = (F.col(f"{c}_{year}") for year in (first, second) for c in ("value", "quantity"))
    both = products.where((v1 > 0) & (q1 > 0) & (v2 > 0) & (q2 > 0))
    return both.groupBy("market_name", "hfss").agg(
        F.count(F.lit(1)).alias("products"), (100 * F.sum(v1 * (v2 / q2) / (v1 / q1)) / F.sum(v1)).alias("price_index")
    )


def discount_depth(linked: DataFrame) -> DataFrame:
    """Part of the regular price that promotions take off, per market and flag.

    A product's regular price is what its packs cost off promotion in the same
    market and year; negative means that promoted packs cost more."""
    lines = priced_lines(linked).where(F.col("promcode").isNotNull()).withColumn("promoted", on_promotion())
    sums = [
        F.sum(F.when(F.col("promoted") == on, F.col(c))).alias(f"{name}_{c}")
        for name, on in (("promo", True), ("regular", False)) for c in ("value", "quantity")
    ]
    products = lines.groupBy("market_name", "prodcode", "year", "hfss").agg(*sums)
    sold_both_ways = products.where(" AND ".join(f"{n}_{c} > 0" for n in ("promo", "regular") for c in ("value", "quantity")))
    at_regular_price = F.col("promo_quantity") * F.col("regular_value") / F.col("regular_quantity")
    return sold_both_ways.groupBy("market_name", "hfss").agg(
        F.count_distinct("prodcode").alias("products"),
        F.round(1 - F.sum("promo_value") / F.sum(at_regular_price), 6).alias("discount"),
    )
