"""CRM enrichment: customer aliases and product-to-service-category mappings, with their audits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.catalog import Tables
from rackhouse.functions.text import norm_name
from rackhouse.operators.latest import latest_per_key
from rackhouse.operators.ordering import with_position
from rackhouse.plans.assets import asset_vm_inventory, asset_vms
from rackhouse.plans.crm import accounts_current, crm_accounts_current, order_lines_current, orders_current, products_current
from rackhouse.sources.store import BUCKETS, Store, bucket

DEFAULT_AS_OF = datetime(2026, 3, 4, 0, 0, 0)
# Service categories that have a page in the service catalogue.
KNOWN_CATEGORIES = ["compute", "storage", "backup", "network", "license", "colocation", "support", "other"]
DEFAULT_UNIT = "Adet"
# Reclassification rules (old category, case-insensitive product-name pattern, new category), applied in order.
RECLASSIFY_RULES = [
    ("other", r"^colocation\b", "colocation"),
    ("other", r"^licen[cs]e\b", "license"),
    ("other", r"^(backup|storage|network|compute|support)\b.*\bblock\b", "storage"),
    ("support", r"^colocation\b", "colocation"),
]


def seed_aliases(accounts: DataFrame, vms: DataFrame, aliases: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge auto aliases for active accounts into the alias table; manual rows never change.

    VM customer values are reduced to one row per normalised name (the least
    original spelling) before the join, so a customer owning most VMs costs
    one row.
    """
    values = (vms.filter(F.col("musteri").isNotNull())
              .groupBy(norm_name(F.col("musteri")).alias("key"))
              .agg(F.min("musteri").alias("netbox_musteri_value")))
    manual = aliases.filter(F.col("source") == "manual")
    stamp = F.lit(as_of).cast("timestamp")
    proposed = (accounts.select(F.col("accountid").alias("crm_accountid"), F.col("name").alias("crm_account_name"),
                                norm_name(F.col("name")).alias("canonical_customer_key"))
                .join(values, F.col("canonical_customer_key") == F.col("key"), "left").drop("key")
                .join(manual.select("crm_accountid"), "crm_accountid", "left_anti"))
    existing = aliases.select("crm_accountid", F.col("created_at").alias("old_created"))
    auto = (proposed.join(existing, "crm_accountid", "left")
            .select("crm_accountid", "crm_account_name", "canonical_customer_key", "netbox_musteri_value",
                    F.lit("auto").alias("source"), F.coalesce("old_created", stamp).alias("created_at"),
                    stamp.alias("updated_at")))
    untouched = aliases.join(auto.select("crm_accountid"), "crm_accountid", "left_anti")
    return untouched.select(*auto.columns).unionByName(auto)


def store_aliases(store: Store, table: str, accounts: DataFrame, vms: DataFrame, landed: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> None:
    """Seed the stored alias ``table``, which begins as the ``landed`` one."""
    stored = store.read(table) if store.folders(table) else landed
    seeded = seed_aliases(accounts, vms, stored, as_of)
    store.commit(store.write(table, seeded, bucket(["crm_accountid"]), [str(i) for i in range(BUCKETS)]))


def unmatched(aliases: DataFrame) -> DataFrame:
    """Auto aliases without a customer value, numbered by account name (NULLs last), then id."""
    rows = aliases.filter((F.col("source") == "auto") & F.col("netbox_musteri_value").isNull()).select(
        "crm_accountid", "crm_account_name", "canonical_customer_key")
    positioned = with_position(rows, [F.col("crm_account_name").asc_nulls_last(), F.col("crm_accountid")])
    return positioned.select("position", "crm_accountid", "crm_account_name", "canonical_customer_key")


def _mapping(mappings: DataFrame, source: str) -> DataFrame:
    rows = mappings.filter(F.col("source") == source).select(F.lower("productid").alias("productid"), "category",
                                                             "unit", "updated_at")
    return latest_per_key(rows, ["productid"], ["updated_at"])


def category_map(products: DataFrame, mappings: DataFrame) -> DataFrame:
    """Category and unit per active product: override, else preset ('yaml'), else 'other' ('default')."""
    o = _mapping(mappings, "override").select("productid", F.col("category").alias("o_cat"), F.col("unit").alias("o_unit"), F.lit(True).alias("has_o"))
    p = _mapping(mappings, "preset").select("productid", F.col("category").alias("p_cat"), F.col("unit").alias("p_unit"), F.lit(True).alias("has_p"))
    j = products.select("productid", F.col("name").alias("product_name")).join(o, "productid", "left").join(
        p, "productid", "left")
    has_o, has_p = F.col("has_o").isNotNull(), F.col("has_p").isNotNull()
    category = F.coalesce(F.when(has_o, F.col("o_cat")).when(has_p, F.col("p_cat")), F.lit("other"))
    source = F.when(has_o, "override").when(has_p, "yaml").otherwise("default")
    unit = F.when(has_o, F.col("o_unit")).when(has_p, F.col("p_unit"))
    unit = F.when(F.trim(F.coalesce(unit, F.lit(""))) == "", F.lit(DEFAULT_UNIT)).otherwise(unit)
    out = j.select("productid", "product_name", category.alias("category"), source.alias("category_source"),
                   unit.alias("unit"))
    return out.filter(F.col("category").isin(KNOWN_CATEGORIES))


def reclassify(mappings: DataFrame, products: DataFrame,
               rules: Sequence[tuple[str, str, str]] = RECLASSIFY_RULES) -> DataFrame:
    """Preset rows moved to a new category when category and name pattern match; rules in order."""
    presets = mappings.filter(F.col("source") == "preset").select(F.lower("productid").alias("productid"),
                                                                  "category", "unit", "updated_at")
    names = products.select("productid", F.col("name").alias("product_name"))
    j = presets.join(names, "productid", "left").withColumn("old_category", F.col("category"))
    cat: Column = F.col("category")
    for old, pattern, new in rules:
        hit = (cat == old) & F.coalesce(F.col("product_name").rlike("(?i)" + pattern), F.lit(False))
        cat = F.when(hit, F.lit(new)).otherwise(cat)
    return j.select("productid", "product_name", "old_category", cat.alias("category"), "unit",
                    (cat != F.col("old_category")).alias("moved"))


def adopt_legacy(mappings: DataFrame) -> DataFrame:
    """Override rows from legacy mappings of products without an override; unknown categories -> other."""
    legacy = mappings.filter(F.col("source") == "legacy").select(
        F.lower("productid").alias("productid"), "category", "unit", "updated_at")
    # greatest updated_at, ties by category ascending
    newest_time = legacy.groupBy("productid").agg(F.max("updated_at").alias("updated_at"))
    best = (legacy.join(newest_time, ["productid", "updated_at"])
            .groupBy("productid").agg(F.min(F.struct("category", "unit")).alias("b"))
            .select("productid", F.col("b.category").alias("category"), F.col("b.unit").alias("unit")))
    overrides = mappings.filter(F.col("source") == "override").select(F.lower("productid").alias("productid"))
    out = best.join(overrides, "productid", "left_anti")
    return out.select("productid",
                      F.when(F.col("category").isin(KNOWN_CATEGORIES), F.col("category")).otherwise("other")
                      .alias("category"), "unit", F.lit("override").alias("source"))


def coverage(products: DataFrame, mappings: DataFrame) -> DataFrame:
    """Where each active product's category comes from: override, seed (preset) or missing."""
    srcs = (mappings.select(F.lower("productid").alias("productid"), "source")
            .groupBy("productid").agg(F.count_if(F.col("source") == "override").alias("o"),
                                      F.count_if(F.col("source") == "preset").alias("p")))
    j = products.select("productid", F.col("name").alias("product_name")).join(srcs, "productid", "left")
    label = F.when(F.col("o") > 0, "override").when(F.col("p") > 0, "seed").otherwise("missing")
    return j.select("productid", "product_name", label.alias("coverage"))


def sold_unmapped(pages: DataFrame, mappings: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Products in category 'other' sold on fulfilled or invoiced orders in the 12 months up to as_of."""
    orders = orders_current(pages).filter(F.col("statecode").isin(3, 4)).select(
        "salesorderid", F.coalesce("datefulfilled", "submitdate", "modifiedon").alias("order_date"))
    stamp = F.lit(as_of).cast("timestamp")
    window = orders.filter((F.col("order_date") >= F.add_months(stamp, -12).cast("timestamp"))
                           & (F.col("order_date") <= stamp))
    lines = order_lines_current(pages).select("salesorderid", "productid").join(window, "salesorderid")
    other = category_map(products_current(pages), mappings).filter(F.col("category") == "other").select(
        "productid", "product_name")
    sold = lines.groupBy("productid").agg(F.count_distinct("salesorderid").alias("order_count"),
                                          F.max("order_date").alias("last"))
    return sold.join(other, "productid").select("productid", "product_name", "order_count",
                                                F.to_date("last").alias("last_order_date"))


# ---- entry points ----------------------------------------------------------

def customer_alias_seed(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """The alias table with rows for all active accounts; with a ``warehouse``, merged into the table stored there.

    The stored table begins as the landed one, and accounts and VMs are then those of all pages so far.
    """
    t = Tables(spark, root)
    if not warehouse:
        return seed_aliases(accounts_current(t.api_pages), asset_vms(t.api_pages), t.customer_aliases, as_of)
    store = Store(spark, warehouse)
    store_aliases(store, "customer_aliases", crm_accounts_current(spark, root, warehouse), asset_vm_inventory(spark, root, warehouse),
                  t.customer_aliases, as_of)
    return store.read("customer_aliases", t.customer_aliases.schema)


def unmatched_aliases(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return unmatched(customer_alias_seed(spark, root, as_of))


def product_category_map(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return category_map(products_current(t.api_pages), t.service_mappings)


def category_reclassify(spark: SparkSession, root: str,
                        rules: Sequence[tuple[str, str, str]] = RECLASSIFY_RULES) -> DataFrame:
    t = Tables(spark, root)
    from rackhouse.plans.crm import product_versions

    names = latest_per_key(product_versions(t.api_pages).filter(F.col("productid").isNotNull())
                           .select("fetched_at", "page_id", "item_position", "productid", "name"),
                           ["productid"], ["fetched_at", "page_id", "item_position"])
    return reclassify(t.service_mappings, names, rules)


def legacy_override_adopt(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Overrides made from legacy mappings; with a ``warehouse``, appended there unless the product has one already."""
    adopted = adopt_legacy(Tables(spark, root).service_mappings)
    if not warehouse:
        return adopted
    store = Store(spark, warehouse)
    store.add_new("adopted_overrides", adopted, ["productid"], bucket(["productid"]))
    return store.read("adopted_overrides", adopted.schema)


def mapping_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage(products_current(t.api_pages), t.service_mappings)


def sold_but_unmapped(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return sold_unmapped(t.api_pages, t.service_mappings, as_of)


# ---- reference SQL (DuckDB dialect), used by the tests ----

def _known() -> str:
    return ", ".join(f"'{c}'" for c in KNOWN_CATEGORIES)


def _products_sql() -> str:
    from rackhouse.plans.crm import CRM_PRODUCTS_SQL

    return CRM_PRODUCTS_SQL


PRODUCT_CATEGORY_SQL = "WITH products AS (" + _products_sql() + """),
o AS (SELECT lower(productid) AS productid, arg_max(category, updated_at) AS cat, arg_max(unit, updated_at) AS unit
      FROM service_mappings WHERE source = 'override' GROUP BY ALL),
p AS (SELECT lower(productid) AS productid, arg_max(category, updated_at) AS cat, arg_max(unit, updated_at) AS unit
      FROM service_mappings WHERE source = 'preset' GROUP BY ALL),
j AS (
    SELECT pr.productid, pr.name AS product_name,
           CASE WHEN o.cat IS NOT NULL THEN o.cat WHEN p.cat IS NOT NULL THEN p.cat ELSE 'other' END AS category,
           CASE WHEN o.cat IS NOT NULL THEN 'override' WHEN p.cat IS NOT NULL THEN 'yaml' ELSE 'default' END
             AS category_source,
           CASE WHEN o.cat IS NOT NULL THEN o.unit WHEN p.cat IS NOT NULL THEN p.unit END AS unit
    FROM products pr LEFT JOIN o USING (productid) LEFT JOIN p USING (productid)
)
SELECT productid, product_name, category, category_source,
       CASE WHEN trim(coalesce(unit, '')) = '' THEN 'Adet' ELSE unit END AS unit
FROM j WHERE category IN (""" + _known() + """)
"""

MAPPING_COVERAGE_SQL = "WITH products AS (" + _products_sql() + """)
SELECT productid, name AS product_name,
       CASE WHEN EXISTS (SELECT 1 FROM service_mappings m WHERE lower(m.productid) = products.productid
                         AND m.source = 'override') THEN 'override'
            WHEN EXISTS (SELECT 1 FROM service_mappings m WHERE lower(m.productid) = products.productid
                         AND m.source = 'preset') THEN 'seed' ELSE 'missing' END AS coverage
FROM products
"""

LEGACY_ADOPT_SQL = """
WITH l AS (
    SELECT lower(productid) AS productid, category, unit FROM service_mappings WHERE source = 'legacy'
    QUALIFY row_number() OVER (PARTITION BY lower(productid) ORDER BY updated_at DESC, category ASC) = 1
)
SELECT productid, CASE WHEN category IN (""" + _known() + """) THEN category ELSE 'other' END AS category, unit,
       'override' AS source
FROM l WHERE productid NOT IN (SELECT lower(productid) FROM service_mappings WHERE source = 'override')
"""


def _accounts_sql() -> str:
    from rackhouse.plans.crm import CRM_ACCOUNTS_SQL

    return CRM_ACCOUNTS_SQL


def _assets_sql() -> str:
    from rackhouse.plans.assets import ASSET_VMS_SQL

    return ASSET_VMS_SQL


ALIAS_SEED_SQL = "WITH accounts AS (" + _accounts_sql() + "), vms AS (" + _assets_sql() + """),
vals AS (
    SELECT trim(regexp_replace(lower(musteri), '\\s+', ' ', 'g')) AS key, min(musteri) AS v
    FROM vms WHERE musteri IS NOT NULL GROUP BY ALL
),
auto AS (
    SELECT a.accountid AS crm_accountid, a.name AS crm_account_name,
           trim(regexp_replace(lower(a.name), '\\s+', ' ', 'g')) AS canonical_customer_key, vals.v AS netbox_musteri_value,
           'auto' AS source, coalesce(old.created_at, TIMESTAMPTZ '2026-03-04 00:00:00+00') AS created_at,
           TIMESTAMPTZ '2026-03-04 00:00:00+00' AS updated_at
    FROM accounts a
    LEFT JOIN vals ON vals.key = trim(regexp_replace(lower(a.name), '\\s+', ' ', 'g'))
    LEFT JOIN customer_aliases old ON old.crm_accountid = a.accountid
    WHERE a.accountid NOT IN (SELECT crm_accountid FROM customer_aliases WHERE source = 'manual')
)
SELECT crm_accountid, crm_account_name, canonical_customer_key, netbox_musteri_value, source, created_at, updated_at
FROM customer_aliases WHERE crm_accountid NOT IN (SELECT crm_accountid FROM auto)
UNION ALL
SELECT * FROM auto
"""

UNMATCHED_ALIASES_SQL = "WITH seeded AS (" + ALIAS_SEED_SQL + """)
SELECT (row_number() OVER (ORDER BY crm_account_name ASC NULLS LAST, crm_accountid))::INT AS position,
       crm_accountid, crm_account_name, canonical_customer_key
FROM seeded WHERE source = 'auto' AND netbox_musteri_value IS NULL
"""


def _sold_sql() -> str:
    from rackhouse.plans.crm import CRM_ORDER_LINES_SQL, CRM_ORDERS_SQL

    return ("WITH orders AS (" + CRM_ORDERS_SQL + "), lines AS (" + CRM_ORDER_LINES_SQL + "), cats AS ("
            + PRODUCT_CATEGORY_SQL + """),
w AS (
    SELECT salesorderid, coalesce(datefulfilled, submitdate, modifiedon) AS order_date FROM orders
    WHERE statecode IN (3, 4)
      AND coalesce(datefulfilled, submitdate, modifiedon) >= TIMESTAMPTZ '2026-03-04 00:00:00+00' - INTERVAL 12 MONTH
      AND coalesce(datefulfilled, submitdate, modifiedon) <= TIMESTAMPTZ '2026-03-04 00:00:00+00'
)
SELECT l.productid, c.product_name, count(DISTINCT l.salesorderid) AS order_count,
       CAST(max(w.order_date) AS DATE) AS last_order_date
FROM lines l JOIN w USING (salesorderid) JOIN cats c ON c.productid = l.productid AND c.category = 'other'
GROUP BY ALL
""")


SOLD_BUT_UNMAPPED_SQL = _sold_sql()
