"""CRM discovery: accounts, products, price lists, prices, sales orders and their lines.

Records are sparse (an absent key means NULL); lookups carry an id in
``_x_value`` and a display label in the ``_x_value@...FormattedValue``
annotation.  Every fetched version is kept in the pages; the current-state
tables take the newest version per id by (fetched_at, page_id, item_position),
which wins with its NULLs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from rackhouse.catalog import Tables
from rackhouse.operators.latest import latest_per_key
from rackhouse.operators.shape import ANNOTATION, as_double, as_int, as_long, as_time, field, string_schema, text
from rackhouse.operators.state import merge_current
from rackhouse.sources.pages import items_of, parse_items, unwrap_pages
from rackhouse.sources.sinks import append_new, archive_raw
from rackhouse.sources.store import Store, bucket, keep_newest

VERSION_ORDER = ["fetched_at", "page_id", "item_position"]
DEFAULT_AS_OF = datetime(2026, 3, 4, 0, 0, 0)

ACCOUNT_FIELDS = ["accountid", "name", "accountnumber", "statecode", "statecode" + ANNOTATION,
                  "_ownerid_value", "_ownerid_value" + ANNOTATION, "modifiedon"]
PRODUCT_FIELDS = ["productid", "name", "productnumber", "statecode", "blt_productgroup",
                  "blt_productgroup" + ANNOTATION, "modifiedon"]
PRICELEVEL_FIELDS = ["pricelevelid", "name", "_transactioncurrencyid_value", "exchangerate", "modifiedon"]
PRICE_FIELDS = ["productpricelevelid", "_pricelevelid_value", "_pricelevelid_value" + ANNOTATION,
                "_productid_value", "_productid_value" + ANNOTATION, "_uomid_value", "_uomid_value" + ANNOTATION,
                "amount", "modifiedon"]
LINE_FIELDS = ["salesorderdetailid", "_salesorderid_value", "_productid_value", "quantity", "priceperunit",
               "extendedamount"]
ORDER_FIELDS = ["salesorderid", "name", "ordernumber", "_customerid_value", "_customerid_value" + ANNOTATION,
                "totalamount", "statecode", "statecode" + ANNOTATION, "submitdate", "datefulfilled", "modifiedon"]
ORDER_SCHEMA = StructType(string_schema(ORDER_FIELDS).fields
                          + [StructField("order_details", ArrayType(string_schema(LINE_FIELDS)))])


def records(pages: DataFrame, endpoint: str, schema: StructType) -> DataFrame:
    """Every version of one CRM entity, parsed into ``r`` with its page coordinates."""
    return parse_items(items_of(pages, "crm", endpoint), schema)


def _id(c: Column) -> Column:
    return F.lower(text(c))


def account_versions(pages: DataFrame) -> DataFrame:
    def r(n):
        return field("r", n)

    return records(pages, "accounts", string_schema(ACCOUNT_FIELDS)).select(
        *VERSION_ORDER, _id(r("accountid")).alias("accountid"), text(r("name")).alias("name"),
        text(r("accountnumber")).alias("accountnumber"), as_int(r("statecode")).alias("statecode"),
        text(r("statecode" + ANNOTATION)).alias("state_label"), text(r("_ownerid_value")).alias("owner_id"),
        text(r("_ownerid_value" + ANNOTATION)).alias("owner_name"), as_time(r("modifiedon")).alias("modifiedon"))


def product_versions(pages: DataFrame) -> DataFrame:
    def r(n):
        return field("r", n)

    return records(pages, "products", string_schema(PRODUCT_FIELDS)).select(
        *VERSION_ORDER, _id(r("productid")).alias("productid"), text(r("name")).alias("name"),
        text(r("productnumber")).alias("productnumber"), as_int(r("statecode")).alias("statecode"),
        as_long(r("blt_productgroup")).alias("product_group"),
        text(r("blt_productgroup" + ANNOTATION)).alias("product_group_label"),
        as_time(r("modifiedon")).alias("modifiedon"))


def order_versions(pages: DataFrame) -> DataFrame:
    def r(n):
        return field("r", n)

    return records(pages, "salesorders", ORDER_SCHEMA).select(
        *VERSION_ORDER, _id(r("salesorderid")).alias("salesorderid"), text(r("name")).alias("name"),
        text(r("ordernumber")).alias("ordernumber"), text(r("_customerid_value")).alias("customer_id"),
        text(r("_customerid_value" + ANNOTATION)).alias("customer_name"),
        as_double(r("totalamount")).alias("totalamount"), as_int(r("statecode")).alias("statecode"),
        text(r("statecode" + ANNOTATION)).alias("state_label"), as_time(r("submitdate")).alias("submitdate"),
        as_time(r("datefulfilled")).alias("datefulfilled"), as_time(r("modifiedon")).alias("modifiedon"),
        r("order_details").alias("order_details"))


def pricelevel_versions(pages: DataFrame) -> DataFrame:
    def r(n):
        return field("r", n)

    return records(pages, "pricelevels", string_schema(PRICELEVEL_FIELDS)).select(
        *VERSION_ORDER, _id(r("pricelevelid")).alias("pricelevelid"), text(r("name")).alias("name"))


def price_versions(pages: DataFrame) -> DataFrame:
    def r(n):
        return field("r", n)

    return records(pages, "productpricelevels", string_schema(PRICE_FIELDS)).select(
        *VERSION_ORDER, _id(r("productpricelevelid")).alias("productpricelevelid"),
        _id(r("_pricelevelid_value")).alias("pricelevel_id"),
        _id(r("_productid_value")).alias("product_id"),
        text(r("_uomid_value")).alias("uom_id"), text(r("_uomid_value" + ANNOTATION)).alias("uom_label"),
        as_double(r("amount")).alias("amount"))


def _kept_orders(orders: DataFrame, include_active: bool) -> DataFrame:
    ok = F.col("salesorderid").isNotNull()
    if not include_active:
        ok = ok & F.col("statecode").isin(3, 4)
    return orders.filter(ok)


def accounts_current(pages: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Active accounts, newest active version per id, with first and last observation.

    The version columns stay in the table: a later merge needs them to tell an older page from a newer one.
    """
    return merged_accounts(active_accounts(pages), current)


def _active(versions: DataFrame, key: str) -> DataFrame:
    return versions.filter(F.col(key).isNotNull() & (F.col("statecode") == 0))


def active_accounts(pages: DataFrame) -> DataFrame:
    return _active(account_versions(pages), "accountid")


def active_products(pages: DataFrame) -> DataFrame:
    return _active(product_versions(pages), "productid")


def merged_accounts(versions: DataFrame, current: DataFrame | None = None) -> DataFrame:
    merged = merge_current(versions, ["accountid"], VERSION_ORDER, observed="fetched_at", current=current)
    return merged.select("accountid", "name", "accountnumber", "statecode", "state_label", "owner_id",
                         "owner_name", "modifiedon", "first_observed", "last_observed", *VERSION_ORDER)


def products_current(pages: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return merged_products(active_products(pages), current)


def merged_products(versions: DataFrame, current: DataFrame | None = None) -> DataFrame:
    merged = merge_current(versions, ["productid"], VERSION_ORDER, observed="fetched_at", current=current)
    return merged.select("productid", "name", "productnumber", "product_group", "product_group_label",
                         "modifiedon", "first_observed", "last_observed", *VERSION_ORDER)


ORDER_COLUMNS = ["salesorderid", "name", "ordernumber", "customer_id", "customer_name", "totalamount", "statecode",
                 "state_label", "submitdate", "datefulfilled", "modifiedon"]


def orders_current(pages: DataFrame, include_active: bool = False) -> DataFrame:
    """Kept orders as they are now."""
    return newest_orders(pages, include_active).select(*ORDER_COLUMNS)


def newest_orders(pages: DataFrame, include_active: bool = False) -> DataFrame:
    """Newest version of every kept order, with its place among the pages."""
    kept = _kept_orders(order_versions(pages), include_active).drop("order_details")
    return latest_per_key(kept, ["salesorderid"], VERSION_ORDER, columns=[*ORDER_COLUMNS, *VERSION_ORDER])


LINE_ORDER = [*VERSION_ORDER, "line_position"]


def order_lines_current(pages: DataFrame, include_active: bool = False) -> DataFrame:
    """Order lines as they are now."""
    return newest_order_lines(pages, include_active).drop(*LINE_ORDER)


def newest_order_lines(pages: DataFrame, include_active: bool = False) -> DataFrame:
    """Lines of every kept order version; the header's id fills a missing order id."""
    orders = _kept_orders(order_versions(pages), include_active)
    lines = orders.select(*VERSION_ORDER, "salesorderid",
                          F.posexplode("order_details").alias("line_position", "l"))
    shaped = lines.select(
        *VERSION_ORDER, "line_position",
        _id(F.col("l.salesorderdetailid")).alias("salesorderdetailid"),
        F.coalesce(_id(F.col("l._salesorderid_value")), F.col("salesorderid")).alias("salesorderid"),
        _id(F.col("l._productid_value")).alias("productid"),
        as_double(F.col("l.quantity")).alias("quantity"), as_double(F.col("l.priceperunit")).alias("priceperunit"),
        as_double(F.col("l.extendedamount")).alias("extendedamount"))
    newest = latest_per_key(shaped.filter(F.col("salesorderdetailid").isNotNull()), ["salesorderdetailid"], LINE_ORDER)
    return newest.select("salesorderdetailid", "salesorderid", "productid", "quantity", "priceperunit",
                         "extendedamount", *LINE_ORDER)


def price_catalog(pages: DataFrame) -> DataFrame:
    """List name, product name, unit and amount for every current price entry."""
    return price_entries(pages).drop("product_id")


def price_entries(pages: DataFrame) -> DataFrame:
    """The price catalog with each entry's product id."""
    prices = latest_per_key(price_versions(pages).filter(F.col("productpricelevelid").isNotNull()),
                            ["productpricelevelid"], VERSION_ORDER)
    lists = latest_per_key(pricelevel_versions(pages).filter(F.col("pricelevelid").isNotNull()),
                           ["pricelevelid"], VERSION_ORDER).select(
        F.col("pricelevelid").alias("pricelevel_id"), F.col("name").alias("list_name"))
    products = latest_per_key(product_versions(pages).filter(F.col("productid").isNotNull())
                              .select(*VERSION_ORDER, "productid", "name"), ["productid"], VERSION_ORDER).select(
        F.col("productid").alias("product_id"), F.col("name").alias("product_name"))
    out = prices.join(lists, "pricelevel_id", "left").join(products, "product_id", "left")
    return out.select(
        "productpricelevelid",
        F.coalesce("list_name", "pricelevel_id").alias("price_list_name"),
        F.coalesce("product_name", "product_id").alias("product_name"),
        F.coalesce("uom_label", "uom_id").alias("unit"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"), "product_id")


def pricelevel_check(pages: DataFrame) -> DataFrame:
    """Price counts per list, empty lists and orphan list ids."""
    lists = (pricelevel_versions(pages).filter(F.col("pricelevelid").isNotNull())
             .select(F.col("pricelevelid").alias("pricelevel_id")).distinct().withColumn("is_list", F.lit(True)))
    prices = latest_per_key(price_versions(pages).filter(F.col("productpricelevelid").isNotNull()),
                            ["productpricelevelid"], VERSION_ORDER)
    counts = (prices.filter(F.col("pricelevel_id").isNotNull()).groupBy("pricelevel_id")
              .agg(F.count_distinct("productpricelevelid").alias("price_count")))
    out = lists.join(counts, "pricelevel_id", "full")
    is_list = F.coalesce(F.col("is_list"), F.lit(False))
    count = F.coalesce(F.col("price_count"), F.lit(0)).cast("bigint")
    status = F.when(is_list & (count == 0), "empty").when(~is_list, "orphan").otherwise("ok")
    return out.select("pricelevel_id", is_list.alias("is_list"), count.alias("price_count"), status.alias("status"))


PRICE_EXPECTED = ["productpricelevelid", "_pricelevelid_value", "_productid_value", "_uomid_value", "amount"]
PRICE_LABELLED = ["_pricelevelid_value", "_productid_value", "_uomid_value"]


def field_coverage(pages: DataFrame) -> DataFrame:
    """Which expected price fields the items carry; a label is present with any annotation key."""
    keys = items_of(pages, "crm", "productpricelevels").select(F.json_object_keys("item").alias("k"))
    def annotated(prefix: str) -> Column:
        return F.exists("k", lambda x: x.startswith(prefix + "@"))

    checks = ([(f, F.array_contains("k", f)) for f in PRICE_EXPECTED]
              + [(f"{f}_label", annotated(f)) for f in PRICE_LABELLED])
    counted = keys.agg(*[F.count_if(cond).alias(name) for name, cond in checks])
    stacked = counted.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).cast("bigint").alias("records_with_field"))
        for name, _ in checks])).alias("s")).select("s.*")
    return stacked.withColumn("status", F.when(F.col("records_with_field") > 0, "OK").otherwise("MISSING"))


CRM_TYPES = ["account", "product", "pricelevel", "productpricelevel", "salesorder", "salesorderdetail"]


def type_counts(pages: DataFrame) -> DataFrame:
    """Items fetched against records emitted by normalisation, per record type."""
    acc = account_versions(pages).select(
        F.lit("account").alias("data_type"),
        (F.col("accountid").isNotNull() & (F.col("statecode") == 0)).alias("emitted"))
    prod = product_versions(pages).select(
        F.lit("product").alias("data_type"),
        (F.col("productid").isNotNull() & (F.col("statecode") == 0)).alias("emitted"))
    pl = pricelevel_versions(pages).select(F.lit("pricelevel").alias("data_type"),
                                           F.col("pricelevelid").isNotNull().alias("emitted"))
    pr = price_versions(pages).select(F.lit("productpricelevel").alias("data_type"),
                                      F.col("productpricelevelid").isNotNull().alias("emitted"))
    orders = order_versions(pages).withColumn(
        "order_ok", F.col("salesorderid").isNotNull() & F.coalesce(F.col("statecode").isin(3, 4), F.lit(False)))
    so = orders.select(F.lit("salesorder").alias("data_type"), F.col("order_ok").alias("emitted"))
    lines = orders.select("order_ok", F.explode("order_details").alias("l")).select(
        F.lit("salesorderdetail").alias("data_type"),
        (F.col("order_ok") & _id(F.col("l.salesorderdetailid")).isNotNull()).alias("emitted"))
    allv = acc.unionByName(prod).unionByName(pl).unionByName(pr).unionByName(so).unionByName(lines)
    counts = allv.groupBy("data_type").agg(F.count(F.lit(1)).alias("fetched"),
                                           F.count_if(F.coalesce("emitted", F.lit(False))).alias("emitted"))
    spark = pages.sparkSession
    known = spark.createDataFrame([(t,) for t in CRM_TYPES], "data_type STRING")
    out = known.join(counts, "data_type", "left")
    return out.select("data_type", F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
                      F.coalesce("emitted", F.lit(0)).cast("bigint").alias("emitted"))


def sparse_records(current: DataFrame, key: str) -> DataFrame:
    """Each row as a JSON object without its NULL fields; times ISO-8601 UTC with 'Z'."""
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'", "ignoreNullFields": "true"}
    return current.select(key, F.to_json(F.struct(*current.columns), opts).alias("record"))


def recent_changes(pages: DataFrame, as_of: datetime = DEFAULT_AS_OF, span: timedelta = timedelta(hours=24)) -> DataFrame:
    """Accounts, products and orders whose newest version was modified within ``span`` up to ``as_of``."""
    parts = [
        account_versions(pages).select(F.lit("account").alias("entity"), F.col("accountid").alias("id"),
                                       *VERSION_ORDER, "modifiedon"),
        product_versions(pages).select(F.lit("product").alias("entity"), F.col("productid").alias("id"),
                                       *VERSION_ORDER, "modifiedon"),
        order_versions(pages).select(F.lit("salesorder").alias("entity"), F.col("salesorderid").alias("id"),
                                     *VERSION_ORDER, "modifiedon"),
    ]
    allv = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("id").isNotNull())
    newest = latest_per_key(allv, ["entity", "id"], VERSION_ORDER)
    lo, hi = F.lit(as_of - span).cast("timestamp"), F.lit(as_of).cast("timestamp")
    return newest.filter(F.col("modifiedon").between(lo, hi)).select("entity", "id", "modifiedon")


# ---- entry points ----------------------------------------------------------

def _kept(path: str, versions: DataFrame, key: str, merged: Callable[..., DataFrame]) -> DataFrame:
    """The current-state table at ``path`` after merging ``versions`` into it."""
    store = Store(versions.sparkSession, path)
    store.merge("current", versions, bucket([key]), merged)
    return store.read("current", merged(versions).schema).drop(*VERSION_ORDER)


def crm_accounts_current(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    pages = Tables(spark, root).api_pages
    if not warehouse:
        return accounts_current(pages).drop(*VERSION_ORDER)
    return _kept(f"{warehouse}/crm_accounts", active_accounts(pages), "accountid", merged_accounts)


def crm_products_current(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    pages = Tables(spark, root).api_pages
    if not warehouse:
        return products_current(pages).drop(*VERSION_ORDER)
    return _kept(f"{warehouse}/crm_products", active_products(pages), "productid", merged_products)


def crm_orders_current(spark: SparkSession, root: str, include_active: bool = False,
                       warehouse: str | None = None) -> DataFrame:
    rows = newest_orders(Tables(spark, root).api_pages, include_active)
    if warehouse:
        rows = keep_newest(rows, f"{warehouse}/crm_orders", ["salesorderid"], VERSION_ORDER)
    return rows.select(*ORDER_COLUMNS)


def crm_order_lines_current(spark: SparkSession, root: str, include_active: bool = False,
                            warehouse: str | None = None) -> DataFrame:
    rows = newest_order_lines(Tables(spark, root).api_pages, include_active)
    if warehouse:
        rows = keep_newest(rows, f"{warehouse}/crm_order_lines", ["salesorderdetailid"], LINE_ORDER)
    return rows.drop(*LINE_ORDER)


def crm_price_catalog(spark: SparkSession, root: str, export_path: str | None = None) -> DataFrame:
    out = price_catalog(Tables(spark, root).api_pages)
    if export_path:
        from rackhouse.sources.sinks import export_csv

        export_csv(out.drop("productpricelevelid"), export_path, sep=";")
    return out


def crm_pricelevel_check(spark: SparkSession, root: str) -> DataFrame:
    return pricelevel_check(Tables(spark, root).api_pages)


def crm_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    return field_coverage(Tables(spark, root).api_pages)


def crm_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return type_counts(Tables(spark, root).api_pages)


def crm_sparse_export(spark: SparkSession, root: str, export_path: str | None = None) -> DataFrame:
    out = sparse_records(accounts_current(Tables(spark, root).api_pages).drop(*VERSION_ORDER), "accountid")
    if export_path:
        out.select("record").write.mode("overwrite").text(export_path)
    return out


def crm_recent_changes(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                       span: timedelta = timedelta(hours=24)) -> DataFrame:
    return recent_changes(Tables(spark, root).api_pages, as_of, span)


def api_items_unwrap(spark: SparkSession, root: str, quarantine_path: str | None = None,
                     archive_path: str | None = None) -> DataFrame:
    """One row per item of every usable landed page; rejected pages optionally written aside."""
    pages = Tables(spark, root).api_pages
    items, quarantine = unwrap_pages(pages)
    if quarantine_path:
        append_new(quarantine, quarantine_path, ["page_id"])
    if archive_path:
        archive_raw(pages, archive_path)
    return items


# ---- reference SQL (DuckDB dialect), used by the tests ----

def _items_sql(source: str, endpoint: str | None, path: str) -> str:
    """Items of one source/endpoint as (page_id, fetched_at, item_position, item JSON)."""
    where = f"source = '{source}'" + (f" AND endpoint = '{endpoint}'" if endpoint else "")
    return f"""
    SELECT page_id, source, endpoint, fetched_at, (generate_subscripts(arr, 1) - 1)::INT AS item_position,
           unnest(arr) AS item
    FROM (
        SELECT page_id, source, endpoint, fetched_at,
               CASE json_type(json_extract(body, '{path}')) WHEN 'ARRAY' THEN json_extract(body, '{path}')::JSON[]
                    WHEN 'OBJECT' THEN [json_extract(body, '{path}')] ELSE []::JSON[] END AS arr
        FROM api_pages WHERE http_status = 200 AND json_valid(body) AND {where}
    )"""


def _s(field: str) -> str:
    return f"nullif(json_extract_string(item, '$.\"{field}\"'), '')"


API_ITEMS_SQL = " UNION ALL ".join([
    _items_sql("crm", None, "$.value"), _items_sql("itsm", None, "$.data"), _items_sql("netbox", None, "$.results"),
    _items_sql("netbackup", None, "$.data"), _items_sql("hmc", "LogicalPartition", "$.entities"),
    _items_sql("hmc", "ProcessedMetrics", "$"), _items_sql("hmc", "SharedStoragePool", "$")]).replace("\n    SELECT page_id, source", "\nSELECT page_id, source", 1)

CRM_ACCOUNTS_SQL = f"""
WITH v AS (
    SELECT page_id, fetched_at, item_position, lower({_s('accountid')}) AS accountid, {_s('name')} AS name,
           {_s('accountnumber')} AS accountnumber, TRY_CAST(trim({_s('statecode')}) AS INT) AS statecode,
           {_s('statecode' + ANNOTATION)} AS state_label, {_s('_ownerid_value')} AS owner_id,
           {_s('_ownerid_value' + ANNOTATION)} AS owner_name, TRY_CAST({_s('modifiedon')} AS TIMESTAMPTZ) AS modifiedon
    FROM ({_items_sql('crm', 'accounts', '$.value')})
),
kept AS (SELECT * FROM v WHERE accountid IS NOT NULL AND statecode = 0),
seen AS (SELECT accountid, min(fetched_at) AS first_observed, max(fetched_at) AS last_observed FROM kept GROUP BY ALL)
SELECT k.accountid, name, accountnumber, statecode, state_label, owner_id, owner_name, modifiedon,
       first_observed, last_observed
FROM kept k JOIN seen USING (accountid)
QUALIFY row_number() OVER (PARTITION BY k.accountid ORDER BY fetched_at DESC, page_id DESC, item_position DESC) = 1
"""

_ORDER_VERSIONS_SQL = f"""
    SELECT page_id, fetched_at, item_position, item, lower({_s('salesorderid')}) AS salesorderid,
           TRY_CAST(trim({_s('statecode')}) AS INT) AS statecode
    FROM ({_items_sql('crm', 'salesorders', '$.value')})
"""

CRM_ORDERS_SQL = f"""
WITH v AS ({_ORDER_VERSIONS_SQL})
SELECT salesorderid, {_s('name')} AS name, {_s('ordernumber')} AS ordernumber, {_s('_customerid_value')} AS customer_id,
       {_s('_customerid_value' + ANNOTATION)} AS customer_name, TRY_CAST({_s('totalamount')} AS DOUBLE) AS totalamount,
       statecode, {_s('statecode' + ANNOTATION)} AS state_label,
       TRY_CAST({_s('submitdate')} AS TIMESTAMPTZ) AS submitdate,
       TRY_CAST({_s('datefulfilled')} AS TIMESTAMPTZ) AS datefulfilled,
       TRY_CAST({_s('modifiedon')} AS TIMESTAMPTZ) AS modifiedon
FROM v WHERE salesorderid IS NOT NULL AND statecode IN (3, 4)
QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY fetched_at DESC, page_id DESC, item_position DESC) = 1
"""

CRM_ORDER_LINES_SQL = f"""
WITH v AS ({_ORDER_VERSIONS_SQL}),
lines AS (
    SELECT v.fetched_at, v.page_id, v.item_position, v.salesorderid AS header_id,
           generate_subscripts(ls, 1) AS line_position, unnest(ls) AS item
    FROM (SELECT *, CASE WHEN json_type(json_extract(item, '$.order_details')) = 'ARRAY'
                         THEN json_extract(item, '$.order_details')::JSON[] ELSE []::JSON[] END AS ls
          FROM v WHERE salesorderid IS NOT NULL AND statecode IN (3, 4)) v
)
SELECT lower({_s('salesorderdetailid')}) AS salesorderdetailid,
       coalesce(lower({_s('_salesorderid_value')}), header_id) AS salesorderid,
       lower({_s('_productid_value')}) AS productid, TRY_CAST({_s('quantity')} AS DOUBLE) AS quantity,
       TRY_CAST({_s('priceperunit')} AS DOUBLE) AS priceperunit,
       TRY_CAST({_s('extendedamount')} AS DOUBLE) AS extendedamount
FROM lines
WHERE {_s('salesorderdetailid')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower({_s('salesorderdetailid')})
                           ORDER BY fetched_at DESC, page_id DESC, item_position DESC, line_position DESC) = 1
"""

CRM_PRODUCTS_SQL = f"""
WITH v AS (
    SELECT page_id, fetched_at, item_position, lower({_s('productid')}) AS productid, {_s('name')} AS name,
           {_s('productnumber')} AS productnumber, TRY_CAST(trim({_s('statecode')}) AS INT) AS statecode,
           TRY_CAST(trim({_s('blt_productgroup')}) AS BIGINT) AS product_group,
           {_s('blt_productgroup' + ANNOTATION)} AS product_group_label,
           TRY_CAST({_s('modifiedon')} AS TIMESTAMPTZ) AS modifiedon
    FROM ({_items_sql('crm', 'products', '$.value')})
),
kept AS (SELECT * FROM v WHERE productid IS NOT NULL AND statecode = 0),
seen AS (SELECT productid, min(fetched_at) AS first_observed, max(fetched_at) AS last_observed FROM kept GROUP BY ALL)
SELECT k.productid, name, productnumber, product_group, product_group_label, modifiedon, first_observed, last_observed
FROM kept k JOIN seen USING (productid)
QUALIFY row_number() OVER (PARTITION BY k.productid ORDER BY fetched_at DESC, page_id DESC, item_position DESC) = 1
"""

_PRICES_SQL = f"""
prices AS (
    SELECT lower({_s('productpricelevelid')}) AS productpricelevelid,
           lower({_s('_pricelevelid_value')}) AS pricelevel_id, lower({_s('_productid_value')}) AS product_id,
           {_s('_uomid_value')} AS uom_id, {_s('_uomid_value' + ANNOTATION)} AS uom_label,
           TRY_CAST({_s('amount')} AS DOUBLE) AS amount
    FROM ({_items_sql('crm', 'productpricelevels', '$.value')})
    WHERE {_s('productpricelevelid')} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower({_s('productpricelevelid')})
                               ORDER BY fetched_at DESC, page_id DESC, item_position DESC) = 1
),
lists AS (
    SELECT DISTINCT ON (pricelevel_id) pricelevel_id, list_name FROM (
        SELECT lower({_s('pricelevelid')}) AS pricelevel_id, {_s('name')} AS list_name, fetched_at, page_id,
               item_position
        FROM ({_items_sql('crm', 'pricelevels', '$.value')}) WHERE {_s('pricelevelid')} IS NOT NULL)
    ORDER BY pricelevel_id, fetched_at DESC, page_id DESC, item_position DESC
)
"""

CRM_PRICE_CATALOG_SQL = "WITH " + _PRICES_SQL + f"""
, products AS (
    SELECT DISTINCT ON (product_id) product_id, product_name FROM (
        SELECT lower({_s('productid')}) AS product_id, {_s('name')} AS product_name, fetched_at, page_id,
               item_position
        FROM ({_items_sql('crm', 'products', '$.value')}) WHERE {_s('productid')} IS NOT NULL)
    ORDER BY product_id, fetched_at DESC, page_id DESC, item_position DESC
)
SELECT p.productpricelevelid, coalesce(l.list_name, p.pricelevel_id) AS price_list_name,
       coalesce(pr.product_name, p.product_id) AS product_name, coalesce(p.uom_label, p.uom_id) AS unit,
       coalesce(p.amount, 0) AS amount
FROM prices p LEFT JOIN lists l ON l.pricelevel_id = p.pricelevel_id
LEFT JOIN products pr ON pr.product_id = p.product_id
"""

CRM_PRICELEVEL_CHECK_SQL = "WITH " + _PRICES_SQL + """
, counts AS (SELECT pricelevel_id, count(DISTINCT productpricelevelid) AS n FROM prices
             WHERE pricelevel_id IS NOT NULL GROUP BY ALL),
ids AS (SELECT pricelevel_id FROM lists UNION SELECT pricelevel_id FROM counts)
SELECT ids.pricelevel_id, l.pricelevel_id IS NOT NULL AS is_list, coalesce(c.n, 0) AS price_count,
       CASE WHEN l.pricelevel_id IS NOT NULL AND coalesce(c.n, 0) = 0 THEN 'empty'
            WHEN l.pricelevel_id IS NULL THEN 'orphan' ELSE 'ok' END AS status
FROM ids LEFT JOIN lists l USING (pricelevel_id) LEFT JOIN counts c USING (pricelevel_id)
"""

CRM_RECENT_CHANGES_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, lower({_s(key)}) AS id, fetched_at, page_id, item_position,
               TRY_CAST({_s('modifiedon')} AS TIMESTAMPTZ) AS modifiedon
        FROM ({_items_sql('crm', endpoint, '$.value')})"""
    for entity, endpoint, key in [("account", "accounts", "accountid"), ("product", "products", "productid"),
                                  ("salesorder", "salesorders", "salesorderid")]) + """)
SELECT entity, id, modifiedon FROM (
    SELECT * FROM v WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY fetched_at DESC, page_id DESC, item_position DESC) = 1)
WHERE modifiedon BETWEEN TIMESTAMPTZ '2026-03-03 00:00:00+00' AND TIMESTAMPTZ '2026-03-04 00:00:00+00'
"""

CRM_FIELD_COVERAGE_SQL = f"""
WITH k AS (SELECT json_keys(item) AS keys FROM ({_items_sql('crm', 'productpricelevels', '$.value')})),
f AS (
    SELECT unnest(['productpricelevelid', '_pricelevelid_value', '_productid_value', '_uomid_value', 'amount',
                   '_pricelevelid_value_label', '_productid_value_label', '_uomid_value_label']) AS field
)
SELECT field,
       (SELECT count(*) FROM k WHERE CASE WHEN ends_with(f.field, '_label')
            THEN len(list_filter(keys, lambda x: starts_with(x, replace(f.field, '_label', '') || '@'))) > 0
            ELSE list_contains(keys, f.field) END) AS records_with_field,
       CASE WHEN (SELECT count(*) FROM k WHERE CASE WHEN ends_with(f.field, '_label')
            THEN len(list_filter(keys, lambda x: starts_with(x, replace(f.field, '_label', '') || '@'))) > 0
            ELSE list_contains(keys, f.field) END) > 0 THEN 'OK' ELSE 'MISSING' END AS status
FROM f
"""

CRM_TYPE_COUNTS_SQL = "WITH " + ",\n".join([
    f"acc AS (SELECT {_s('accountid')} IS NOT NULL AND TRY_CAST(trim({_s('statecode')}) AS INT) = 0 AS ok "
    f"FROM ({_items_sql('crm', 'accounts', '$.value')}))",
    f"prod AS (SELECT {_s('productid')} IS NOT NULL AND TRY_CAST(trim({_s('statecode')}) AS INT) = 0 AS ok "
    f"FROM ({_items_sql('crm', 'products', '$.value')}))",
    f"pl AS (SELECT {_s('pricelevelid')} IS NOT NULL AS ok FROM ({_items_sql('crm', 'pricelevels', '$.value')}))",
    f"ppl AS (SELECT {_s('productpricelevelid')} IS NOT NULL AS ok "
    f"FROM ({_items_sql('crm', 'productpricelevels', '$.value')}))",
    f"so AS (SELECT item, coalesce({_s('salesorderid')} IS NOT NULL "
    f"AND TRY_CAST(trim({_s('statecode')}) AS INT) IN (3, 4), false) AS ok "
    f"FROM ({_items_sql('crm', 'salesorders', '$.value')}))",
    "lines AS (SELECT so.ok AND nullif(json_extract_string(l, '$.salesorderdetailid'), '') IS NOT NULL AS ok "
    "FROM so, unnest(CASE WHEN json_type(json_extract(so.item, '$.order_details')) = 'ARRAY' "
    "THEN json_extract(so.item, '$.order_details')::JSON[] ELSE []::JSON[] END) AS t(l))",
]) + """
SELECT * FROM (VALUES
    ('account', (SELECT count(*) FROM acc), (SELECT count(*) FILTER (WHERE ok) FROM acc)),
    ('product', (SELECT count(*) FROM prod), (SELECT count(*) FILTER (WHERE ok) FROM prod)),
    ('pricelevel', (SELECT count(*) FROM pl), (SELECT count(*) FILTER (WHERE ok) FROM pl)),
    ('productpricelevel', (SELECT count(*) FROM ppl), (SELECT count(*) FILTER (WHERE ok) FROM ppl)),
    ('salesorder', (SELECT count(*) FROM so), (SELECT count(*) FILTER (WHERE ok) FROM so)),
    ('salesorderdetail', (SELECT count(*) FROM lines), (SELECT count(*) FILTER (WHERE ok) FROM lines))
) AS t(data_type, fetched, emitted)
"""
