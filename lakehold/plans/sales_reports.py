"""Reports over the keyed sales table and quality checks over the raw sales feed.

Reports start from the keyed snapshot (one row per ``(sale_date, sale_id)``,
newest version). Those described as SQL reports run as Spark SQL over the
keyed table registered in the catalog. Currency and store codes are compared
after trimming white space and upper-casing.

Aggregations are written so Spark aggregates partially before each shuffle;
the city dimension is joined after aggregating, when the data is smallest, and
Spark broadcasts it only when its measured size is under the broadcast limit.

The ``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views under their own names (``sale_feed``, ``cities``); tests
compare each job with its statement.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakehold.functions.columns import normalized_code
from lakehold.operators.catalog import create_database, publish
from lakehold.plans.sales_tables import (
    KEYED_SNAPSHOT_SQL,
    SALE_COLUMNS,
    SALES_SPEC,
    TABLE_SCOPE_SNAPSHOT_SQL,
    bulk_load,
    own_name,
    read_sale_feed,
    register_keyed_table,
    snapshot_of_feed,
)
from lakehold.workspace import new_run_dir

# --- DuckDB statements of the results ---------------------------------------

_NORM_CURRENCY = r"upper(regexp_replace(currency, '^\s+|\s+$', '', 'g'))"

DAILY_CITY_SALES_SQL = f"""
WITH snap AS ({KEYED_SNAPSHOT_SQL})
SELECT s.sale_date, s.city_id, s.currency, c.city, s.n_sales, s.total_amount
FROM (
    SELECT sale_date, city_id, {_NORM_CURRENCY} AS currency,
           count(*) AS n_sales, sum(amount) AS total_amount
    FROM snap GROUP BY ALL
) s LEFT JOIN cities c ON s.city_id = c.city_id
"""

RESTATED_SALES_SQL = f"""
WITH current_sales AS ({TABLE_SCOPE_SNAPSHOT_SQL}),
closed_sales AS ({TABLE_SCOPE_SNAPSHOT_SQL.replace("WHERE", "WHERE batch_no <= 61 AND", 1)}),
both_tables AS (SELECT *, true AS closed FROM closed_sales UNION ALL SELECT *, false FROM current_sales)
SELECT sale_date, {_NORM_CURRENCY} AS currency,
       count(*) FILTER (WHERE closed) AS closed_sales, count(*) FILTER (WHERE NOT closed) AS current_sales,
       sum(amount) FILTER (WHERE closed) AS closed_amount, sum(amount) FILTER (WHERE NOT closed) AS current_amount
FROM both_tables WHERE sale_date <= DATE '2024-04-30' GROUP BY ALL
"""

TOP_CITIES_SQL = f"""
WITH snap AS ({KEYED_SNAPSHOT_SQL}),
totals AS (
    SELECT city_id, sum(amount) AS total_amount FROM snap
    WHERE {_NORM_CURRENCY} = 'EUR' AND city_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY city_id
)
SELECT CAST(row_number() OVER (ORDER BY t.total_amount DESC, t.city_id) AS INTEGER) AS rank,
       t.city_id, c.city, t.total_amount
FROM totals t LEFT JOIN cities c ON t.city_id = c.city_id
ORDER BY rank LIMIT 10
"""

COUNTRY_MONTH_ROLLUP_SQL = f"""
WITH snap AS ({KEYED_SNAPSHOT_SQL})
SELECT CAST(grouping(c.country) + grouping(date_trunc('month', s.sale_date)) AS INTEGER) AS level,
       c.country, CAST(date_trunc('month', s.sale_date) AS DATE) AS month,
       count(*) AS n_sales, sum(s.amount) AS total_amount
FROM snap s JOIN cities c ON s.city_id = c.city_id
WHERE {_NORM_CURRENCY.replace("currency", "s.currency")} = 'EUR' AND s.amount IS NOT NULL AND s.sale_date IS NOT NULL
GROUP BY ROLLUP (c.country, date_trunc('month', s.sale_date))
"""

STORE_DAILY_TOTALS_SQL = f"""
WITH snap AS ({KEYED_SNAPSHOT_SQL})
SELECT sale_date, upper(regexp_replace(store_code, '^\\s+|\\s+$', '', 'g')) AS store,
       {_NORM_CURRENCY} AS currency, count(*) AS n_sales,
       sum(quantity) AS units, sum(amount) AS total_amount
FROM snap GROUP BY ALL
"""

SNAPSHOT_PARTITION_STATS_SQL = f"""
WITH snap AS ({KEYED_SNAPSHOT_SQL})
SELECT sale_date, count(*) AS n_rows,
       sum(amount) FILTER (WHERE {_NORM_CURRENCY} = 'EUR') AS eur_amount,
       min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at
FROM snap GROUP BY sale_date
"""

LATE_ARRIVAL_SQL = """
SELECT sale_date, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at - sale_ts >= INTERVAL 24 HOUR) AS n_late,
       max(epoch_us(loaded_at) - epoch_us(sale_ts)) / 3600000000.0 AS max_lag_hours
FROM sale_feed WHERE sale_ts IS NOT NULL GROUP BY sale_date
"""

CORRECTED_SALES_SQL = """
SELECT sale_id, count(*) AS n_rows,
       count(DISTINCT (sale_ts, updated_at, quantity, amount)) AS n_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT sale_date) >= 2 AS moved
FROM sale_feed WHERE sale_id IS NOT NULL
GROUP BY sale_id HAVING count(DISTINCT (sale_ts, updated_at, quantity, amount)) >= 2
"""

UNKNOWN_CITY_REFS_SQL = """
SELECT city_id, count(*) AS n_rows, min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts
FROM sale_feed
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities)
GROUP BY city_id
"""

REPEATED_FEED_ROWS_SQL = f"""
SELECT {", ".join(SALE_COLUMNS)}, count(*) AS n_copies
FROM sale_feed GROUP BY ALL HAVING count(*) >= 2
"""

LOAD_REPORT_SQL = f"""
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE sale_id IS NULL) AS n_null_key,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(SALE_COLUMNS)} FROM sale_feed f2
                                         WHERE f2.source_file = f.source_file)) AS n_repeats,
       count(*) FILTER (WHERE loaded_at - sale_ts >= INTERVAL 24 HOUR) AS n_late
FROM sale_feed f GROUP BY source_file
"""

PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_nulls, "
    f"count(DISTINCT {c}) AS n_distinct FROM sale_feed"
    for c in SALE_COLUMNS
)


# --- the keyed snapshot, published for SQL ----------------------------------


def published_snapshot(spark: SparkSession, data_dir: str) -> str:
    """Build the keyed table from the feed and register it under a name of its own, which is returned."""
    table = bulk_load(spark, read_sale_feed(spark, data_dir), f"{new_run_dir(spark, 'published')}/table")
    return register_keyed_table(spark, table, name=own_name(table))


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/cities.parquet")


def daily_city_sales_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the keyed table and report on it with :func:`daily_city_sales`."""
    return daily_city_sales(spark, published_snapshot(spark, data_dir), read_cities(spark, data_dir))


def daily_city_sales(spark: SparkSession, table: str, cities: DataFrame) -> DataFrame:
    """Sales count and amount per day, city and currency of a registered table, with city names, in SQL."""
    return spark.sql(
        f"""
        SELECT s.sale_date, s.city_id, s.currency, c.city, s.n_sales, s.total_amount
        FROM (
            SELECT sale_date, city_id,
                   upper(regexp_replace(currency, '^\\\\s+|\\\\s+$', '')) AS currency,
                   count(*) AS n_sales, sum(amount) AS total_amount
            FROM {table}
            GROUP BY sale_date, city_id, upper(regexp_replace(currency, '^\\\\s+|\\\\s+$', ''))
        ) s
        LEFT JOIN {{cities}} c ON s.city_id = c.city_id
        """,
        cities=cities.select("city_id", "city"),
    )


def restated_sales_report(
    spark: SparkSession, data_dir: str, closing_day: int = 61, last_date: str = "2024-04-30"
) -> DataFrame:
    """Publish the sales as of the closing load day and as of now, and report what has changed since.

    Both tables hold one row per sale id. The closing day is the load day of ``last_date``.
    """
    feed, spec = read_sale_feed(spark, data_dir), SALES_SPEC.with_options(key_scope="table")
    create_database(spark, "sales_db")
    closed = publish(snapshot_of_feed(feed, spec, upto_day=closing_day), "sales_db.sales_closed")
    current = publish(snapshot_of_feed(feed, spec), "sales_db.sales_current")
    return restated_sales(spark, closed, current, last_date)


def restated_sales(spark: SparkSession, closed: str, current: str, last_date: str) -> DataFrame:
    """Count and amount per day and currency, up to ``last_date``, in two registered tables side by side."""
    return spark.sql(
        f"""
        SELECT sale_date, upper(regexp_replace(currency, '^\\\\s+|\\\\s+$', '')) AS currency,
               count_if(closed) AS closed_sales, count_if(NOT closed) AS current_sales,
               sum(amount) FILTER (WHERE closed) AS closed_amount,
               sum(amount) FILTER (WHERE NOT closed) AS current_amount
        FROM (SELECT sale_date, currency, amount, true AS closed FROM {closed}
              UNION ALL SELECT sale_date, currency, amount, false FROM {current})
        WHERE sale_date <= CAST(:last_date AS DATE)
        GROUP BY sale_date, upper(regexp_replace(currency, '^\\\\s+|\\\\s+$', ''))
        """,
        args={"last_date": last_date},
    )


def top_cities_by_amount(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Publish the keyed table and rank its cities with :func:`top_cities`."""
    return top_cities(spark.table(published_snapshot(spark, data_dir)), read_cities(spark, data_dir), n)


def top_cities(snap: DataFrame, cities: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with the largest euro totals, ties to the smaller city id."""
    totals = (
        snap.where(
            (normalized_code("currency") == "EUR") & F.col("city_id").isNotNull() & F.col("amount").isNotNull()
        )
        .groupBy("city_id")
        .agg(F.sum("amount").alias("total_amount"))
    )
    top = totals.orderBy(F.col("total_amount").desc(), F.col("city_id").asc()).limit(n)
    named = top.join(cities.select("city_id", "city"), "city_id", "left")
    # The window sees the n rows left after the limit only.
    order = Window.orderBy(F.col("total_amount").desc(), F.col("city_id").asc())
    ranked = named.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "city_id", "city", "total_amount")


def country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the keyed table and roll it up with :func:`country_months`."""
    return country_months(spark.table(published_snapshot(spark, data_dir)), read_cities(spark, data_dir))


def country_months(snap: DataFrame, cities: DataFrame) -> DataFrame:
    """Euro sales per country and month, country subtotals and a grand total (ROLLUP)."""
    snap = snap.where(
        (normalized_code("currency") == "EUR") & F.col("amount").isNotNull() & F.col("sale_date").isNotNull()
    )
    # Pre-aggregate per (city, month) before the join: the join then sees one row per pair.
    per_city = snap.groupBy("city_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    with_country = per_city.join(cities.select("city_id", "country"), "city_id")
    rolled = with_country.rollup("country", "month").agg(
        (F.grouping("country") + F.grouping("month")).cast("int").alias("level"),
        F.sum("n").alias("n_sales"),
        F.sum("amount").alias("total_amount"),
    )
    return rolled.select("level", "country", "month", "n_sales", "total_amount")


def store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`store_totals` of the keyed table's rows, merged from the feed in one shuffle."""
    return store_totals(snapshot_of_feed(read_sale_feed(spark, data_dir), SALES_SPEC))


def store_totals(snap: DataFrame) -> DataFrame:
    """Daily count, units and amount per store and currency; store codes matched loosely."""
    return snap.groupBy(
        "sale_date", normalized_code("store_code").alias("store"), normalized_code("currency").alias("currency")
    ).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("total_amount"),
    )


def snapshot_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`partition_stats` of the keyed table's rows, merged from the feed in one shuffle."""
    return partition_stats(snapshot_of_feed(read_sale_feed(spark, data_dir), SALES_SPEC))


def partition_stats(snap: DataFrame) -> DataFrame:
    """Per sale-date partition of the snapshot: rows, euro amount, range of version times."""
    eur = F.when(normalized_code("currency") == "EUR", F.col("amount"))
    return snap.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(eur).alias("eur_amount"),
        F.min("updated_at").alias("min_updated_at"),
        F.max("updated_at").alias("max_updated_at"),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of snapshot amounts per currency.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most 1/``accuracy`` of the group size, and merges partial sketches
    across tasks, so no group is ever sorted in one place.
    """
    snap = snapshot_of_feed(read_sale_feed(spark, data_dir), SALES_SPEC).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = snap.groupBy(normalized_code("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return out.select("currency", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale date: rows, rows loaded 24 hours or more after the sale, and the longest lag."""
    feed = read_sale_feed(spark, data_dir).where(F.col("sale_ts").isNotNull())
    lag_micros = F.unix_micros("loaded_at") - F.unix_micros("sale_ts")
    return feed.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag_micros >= F.lit(24 * 3_600_000_000)).alias("n_late"),
        (F.max(lag_micros) / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
    )


def corrected_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose key arrived in two or more versions, with load span and date moves."""
    feed = read_sale_feed(spark, data_dir).where(F.col("sale_id").isNotNull())
    version = F.struct("sale_ts", "updated_at", "quantity", "amount")
    out = feed.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(version).alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        # Two or more distinct non-null dates exactly when the smallest and largest differ.
        F.coalesce(F.min("sale_date") != F.max("sale_date"), F.lit(False)).alias("moved"),
    )
    return out.where(F.col("n_versions") >= 2)


def unknown_city_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """City ids used by sales rows that the city table does not know."""
    feed = read_sale_feed(spark, data_dir).where(F.col("city_id").isNotNull())
    per_city = feed.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("sale_ts").alias("first_sale_ts"),
        F.max("sale_ts").alias("last_sale_ts"),
    )
    return per_city.join(read_cities(spark, data_dir).select("city_id"), "city_id", "left_anti")


def repeated_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every full feed row that arrived two or more times, with its number of copies."""
    feed = read_sale_feed(spark, data_dir)
    counted = feed.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return counted.where(F.col("n_copies") >= 2)


def load_report_per_file(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per upload file: rows, keyless rows, exact repeats and late rows.

    Keyless rows are written to a quarantine table. Distinct full rows are
    counted first (every column is in the grouping key, so null keys and
    lateness are properties of the distinct row), then rolled up per file.
    """
    feed = read_sale_feed(spark, data_dir)
    quarantine = quarantine or f"{new_run_dir(spark, 'load-report')}/quarantine"
    feed.where(F.col("sale_id").isNull()).write.parquet(quarantine)
    late = (F.unix_micros("loaded_at") - F.unix_micros("sale_ts")) >= F.lit(24 * 3_600_000_000)
    distinct_rows = feed.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy("source_file").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.when(F.col("sale_id").isNull(), F.col("copies")).otherwise(0)).alias("n_null_key"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeats"),
        F.sum(F.when(late, F.col("copies")).otherwise(0)).alias("n_late"),
    )


def _column_values(feed: DataFrame) -> DataFrame:
    """Every feed cell as a (column_name, value) pair, the value as text.

    Text is one-to-one with the values Spark groups as equal: doubles are
    first normalised so that -0.0 and 0.0 are one value, as they are when
    grouping doubles.
    """
    def text(c: str):
        col = F.col(c)
        if dict(feed.dtypes)[c] == "double":
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        if dict(feed.dtypes)[c] == "timestamp":
            col = F.unix_micros(col)  # two instants can print alike when clocks change
        return col.cast("string")

    # A scan for each column reads only that column, and a task's aggregate holds values of one column, not of all.
    return reduce(DataFrame.union, [feed.select(F.lit(c).alias("column_name"), text(c).alias("value")) for c in SALE_COLUMNS])


def profile_sale_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed column: row count, nulls and exact distinct non-null values.

    Cells are unpivoted into (column, value) pairs and counted per pair, then
    per column. The first aggregate combines map-side, so a value that fills
    most of a column (a null note, the usual currency) is reduced where it is
    read; it is about a third faster than one aggregate with fourteen distinct
    counts.
    """
    per_value = _column_values(read_sale_feed(spark, data_dir)).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_nulls"),
        F.count("value").alias("n_distinct"),
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Per feed column: exact rows and nulls, and a one-pass HyperLogLog++ distinct estimate.

    Cells are unpivoted into (column, value-as-text) pairs and grouped by
    column, so every task keeps one sketch per column and ships 14 small
    sketches; one aggregate holding all 14 sketches side by side is about ten
    times slower. ``rsd`` 0.005 gives sketches of 2^16 registers, so the 5%
    tolerance is more than ten standard deviations.
    """
    return _column_values(read_sale_feed(spark, data_dir)).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_nulls"),
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"),
    )


def approx_distinct_sales_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.0045) -> DataFrame:
    """Per sale date: exact row count and an estimate of distinct sale ids.

    ``rsd`` 0.0045 gives sketches of 2^16 registers (an actual relative standard
    deviation of 0.43%), so the 2% tolerance is more than four standard
    deviations for every day group.
    """
    feed = read_sale_feed(spark, data_dir)
    return feed.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("sale_id", rsd).cast("double").alias("approx_sales"),
    )
