"""What listings cost at given moments, and whether advertised discounts were real.

Both look back over a limited time. Listings are therefore cut into stretches of that length, so that
one with very many observations is spread over tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.plans.history import history
from pricetrail.session import new_work_dir

LISTING = ("store", "product", "url", "price_currency")
HOUR = 3_600_000_000


def _priced(rows: DataFrame) -> DataFrame:
    return rows.where((F.col("price") > 0) & (F.col("price") < float("inf")) & F.col("timestamp").isNotNull()).select(
        *LISTING, F.unix_micros("timestamp").alias("time"), "price", "price_no_discount")


def _lowest(*first: Column) -> Column:
    """The row with the smallest ``first``, then price, then list price, which is missing only if it is for all."""
    list_price = F.col("price_no_discount")
    return F.min(F.struct(*first, F.col("price").alias("price"), list_price.isNull().alias("missing"), list_price.alias("price_no_discount")))


def prices_at(rows: DataFrame, moments: DataFrame, max_age_hours: int = 672) -> DataFrame:
    """The last price that every listing had at each ``moment``, if it was seen less than ``max_age_hours`` before.

    An as-of join over stretches of time: a moment meets the rows of its own stretch and the one before,
    and the newest one is found by an aggregate that combines before the shuffle.
    """
    span = max_age_hours * HOUR
    asked = moments.select("moment", F.unix_micros("moment").alias("at")).distinct()
    stretch = F.floor(F.col("at") / span)
    asked = asked.withColumn("stretch", F.explode(F.array(stretch - 1, stretch)))
    met = _priced(rows).withColumn("stretch", F.floor(F.col("time") / span)).join(asked, "stretch")
    met = met.where((F.col("time") <= F.col("at")) & (F.col("time") > F.col("at") - span))
    last = met.groupBy(*LISTING, "moment").agg(_lowest((-F.col("time")).alias("age")).alias("last"))
    return last.select(*LISTING, "moment", F.timestamp_micros(-F.col("last.age")).alias("seen_at"), "last.price", "last.price_no_discount")


def mondays(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Every Monday 00:00 UTC from the earliest to the latest time of ``rows``."""
    week = 168 * HOUR
    # 1970-01-05 was the first Monday.
    monday = F.lit(96 * HOUR)
    ends = rows.agg(F.unix_micros(F.min("timestamp")).alias("first"), F.unix_micros(F.max("timestamp")).alias("last"))
    numbers = F.sequence(F.ceil((F.col("first") - monday) / week), F.floor((F.col("last") - monday) / week), F.lit(1))
    some = ends.where(F.ceil((F.col("first") - monday) / week) <= F.floor((F.col("last") - monday) / week))
    return some.select(F.explode(numbers).alias("week")).select(F.timestamp_micros(F.col("week") * week + monday).alias("moment"))


def weekly_price_panel(spark: SparkSession, root: str) -> DataFrame:
    """What each listing cost at the start of every week."""
    rows = history(spark, root)
    return prices_at(rows, mondays(spark, rows))


def checked_discounts(rows: DataFrame, hours: int = 720) -> DataFrame:
    """Advertised discounts against the prices of the ``hours`` before.

    One row per time at which a listing's list price lay above its price, if it was seen in those hours.
    """
    span = hours * HOUR
    points = _priced(rows).groupBy(*LISTING, "time").agg(_lowest().alias("point")).select(*LISTING, "time", "point.price", "point.price_no_discount")
    # Points stand in their own stretch, and as history in the next one.
    stretch = F.floor(F.col("time") / span)
    points = points.withColumn("own", stretch).withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    before = Window.partitionBy(*LISTING, "stretch").orderBy("time").rangeBetween(-span, -1)
    points = points.withColumns({"prior_low": F.min("price").over(before), "prior_high": F.max("price").over(before)})
    list_price = F.col("price_no_discount")
    found = points.where((F.col("own") == F.col("stretch")) & (list_price > F.col("price")) & (list_price < float("inf")) & F.col("prior_low").isNotNull())
    return found.select(
        *LISTING, F.timestamp_micros("time").alias("timestamp"), "price", "price_no_discount",
        (1 - F.col("price") / list_price).alias("claimed_discount"), "prior_low", (1 - F.col("price") / F.col("prior_low")).alias("real_discount"),
        (F.col("prior_high") >= list_price - 0.005).alias("list_price_charged"))


def discount_truth(spark: SparkSession, root: str) -> DataFrame:
    """Whether the discounts in the price history were real."""
    return checked_discounts(history(spark, root))


def monthly_index(rows: DataFrame) -> DataFrame:
    """One price index per currency and month, over listings that come and go.

    Two months are compared over the listings priced in both. An index is the mean of the ways from the
    first month by way of every other one, so no single month decides, and prices that a store multiplies
    throughout change nothing.
    """
    listing = ["store", "product", "url"]
    month = F.trunc(F.to_date(F.timestamp_micros("time")), "month")
    daily = _priced(rows).where("price_currency in ('$', 'U$S')").withColumn("day", F.floor(F.col("time") / (24 * HOUR))).groupBy(
        "price_currency", *listing, "day").agg(F.min("price").alias("price"), F.min("time").alias("time"))
    monthly = daily.groupBy("price_currency", *listing, month.alias("month")).agg(F.avg(F.log("price")).alias("level"))
    # A listing has one entry a month, so it lists as many pairs as it has months, squared.
    held = monthly.groupBy("price_currency", *listing).agg(F.collect_list(F.struct("month", "level")).alias("months"))
    pairs = held.select("price_currency", F.explode("months").alias("a"), "months").select("price_currency", "a", F.explode("months").alias("b"))
    links = pairs.groupBy("price_currency", F.col("a.month").alias("from"), F.col("b.month").alias("to")).agg(
        F.count("*").alias("listings"), F.avg(F.col("b.level") - F.col("a.level")).alias("link"))
    links = staged_links(links)
    base = links.groupBy("price_currency").agg(F.min("from").alias("base"))
    first = links.join(base, "price_currency").where(F.col("from") == F.col("base")).select("price_currency", F.col("to").alias("from"), F.col("link").alias("first"))
    ways = first.join(links, ["price_currency", "from"]).groupBy("price_currency", F.col("to").alias("month")).agg(F.avg(F.col("first") + F.col("link")).alias("way"))
    months = links.where(F.col("from") == F.col("to")).select("price_currency", F.col("to").alias("month"), "listings")
    return months.join(ways, ["price_currency", "month"], "left").select("price_currency", "month", "listings", (100 * F.exp("way")).alias("price_index"))


def staged_links(links: DataFrame) -> DataFrame:
    """The few links between months, written once because three steps read them."""
    path = f"{new_work_dir(links.sparkSession, 'month-links')}/links"
    links.write.parquet(path)
    return links.sparkSession.read.parquet(path)


def price_inflation_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly inflation of the prices in the history."""
    return monthly_index(history(spark, root))


_POINTS = """
points AS (
    SELECT store, product, url, price_currency, "timestamp" AS t, price, price_no_discount AS list
    FROM price_history WHERE "timestamp" IS NOT NULL AND isfinite(price) AND price > 0
    QUALIFY row_number() OVER (PARTITION BY store, product, url, price_currency, "timestamp" ORDER BY price, price_no_discount NULLS LAST) = 1)
"""

WEEKLY_PRICE_PANEL_SQL = f"""
WITH {_POINTS},
moments AS (
    SELECT m AS moment FROM (SELECT unnest(generate_series(date_trunc('week', min("timestamp")), max("timestamp"), INTERVAL 7 DAYS)) AS m,
                                    min("timestamp") AS first FROM price_history) WHERE m >= first)
SELECT store, product, url, price_currency, moment, t AS seen_at, price, list AS price_no_discount
FROM points JOIN moments ON t <= moment AND t > moment - INTERVAL 672 HOURS
QUALIFY row_number() OVER (PARTITION BY store, product, url, price_currency, moment ORDER BY t DESC) = 1
"""

DISCOUNT_TRUTH_SQL = f"""
WITH {_POINTS}
SELECT * EXCLUDE (high), 1 - price / prior_low AS real_discount, high >= price_no_discount - 0.005 AS list_price_charged FROM (
    SELECT store, product, url, price_currency, t AS "timestamp", price, list AS price_no_discount, 1 - price / list AS claimed_discount,
           min(price) OVER earlier AS prior_low, max(price) OVER earlier AS high
    FROM points WINDOW earlier AS (PARTITION BY store, product, url, price_currency ORDER BY t
        RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
WHERE isfinite(price_no_discount) AND price_no_discount > price AND prior_low IS NOT NULL
"""

PRICE_INFLATION_INDEX_SQL = """
WITH daily AS (
    SELECT price_currency, store, product, url, CAST("timestamp" AS DATE) AS day, min(price) AS price FROM price_history
    WHERE "timestamp" IS NOT NULL AND isfinite(price) AND price > 0 AND price_currency IN ('$', 'U$S') GROUP BY ALL),
m AS (SELECT price_currency AS c, hash(store, product, url) AS id, CAST(date_trunc('month', day) AS DATE) AS month, avg(ln(price)) AS level
      FROM daily GROUP BY c, store, product, url, month),
links AS (SELECT a.c, a.month AS f, b.month AS t, count(*) AS n, avg(b.level - a.level) AS link FROM m a JOIN m b ON a.c = b.c AND a.id = b.id GROUP BY ALL),
ways AS (
    SELECT x.c, y.t, avg(x.link + y.link) AS way FROM links x JOIN links y ON x.c = y.c AND x.t = y.f
    WHERE x.f = (SELECT min(month) FROM m WHERE m.c = x.c) GROUP BY ALL)
SELECT c AS price_currency, t AS month, n AS listings, 100 * exp(way) AS price_index FROM links LEFT JOIN ways USING (c, t) WHERE f = t
"""
