"""Reports that follow the rental history itself: stock left on the shelf, and
what each month's revenue was known to be at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.plans.incremental import with_arrivals
from reelstar.plans.reports import REVENUE
from reelstar.plans.star import current_rentals, keep_condition

REVENUE_CHANGE = "decimal(23,2)"


def _micros(time: str) -> Column:
    """Microseconds since 1970 of a time without a zone."""
    t = F.col(time)
    seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t)
    return F.unix_date(F.to_date(t)) * F.lit(86_400_000_000) + (seconds * 1_000_000).cast("long")


def film_stock_outs(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """How much of the time a store's copies of a film were out, and all of them at once.

    A copy is out from its rental to its return, at most until it is rented
    again or the last rental of all. A rental without a date, of an unknown copy,
    or returned before it began adds no time, but a dated one still shows that
    the copy was back. Each change in a film's copies at a store is one row, so
    the work grows with the rentals and not with the length of the period.
    """
    current = current_rentals(rental).select(
        "inventory_id", _micros("rental_date").alias("start"), _micros("return_date").alias("back")
    )
    period = current.agg(F.min("start").alias("first"), F.max("start").alias("last")).first()
    length = (period["last"] or 0) - (period["first"] or 0)

    last = F.lit(period["last"]).cast("long")
    back = F.when(F.col("back").isNull(), last).when(F.col("back") >= F.col("start"), F.col("back"))
    again = F.lead("start").over(Window.partitionBy("inventory_id").orderBy("start"))
    out = (
        current.where("start IS NOT NULL")
        .groupBy("inventory_id", "start")
        .agg(F.max(back).alias("back"))
        .withColumn("end", F.when(F.col("back").isNotNull(), F.least("back", again, last)))
        .where("end > start")
        .join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
    )
    copies = inventory.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("copies"))
    in_time = Window.partitionBy("store_id", "film_id").orderBy("time")
    changes = (
        out.select("store_id", "film_id", F.inline(F.array(
            F.struct(F.col("start").alias("time"), F.lit(1).alias("more")), F.struct(F.col("end").alias("time"), F.lit(-1).alias("more"))
        )))
        .groupBy("store_id", "film_id", "time")
        .agg(F.sum("more").alias("more"))
        .select("store_id", "film_id", F.sum("more").over(in_time).alias("out"), (F.lead("time").over(in_time) - F.col("time")).alias("lasts"))
        .groupBy("store_id", "film_id", "out")
        .agg(F.sum("lasts").alias("lasts"))
    )
    # Null-safe, since a copy may lack its store or film.
    same = F.col("c.store_id").eqNullSafe(F.col("t.store_id")) & F.col("c.film_id").eqNullSafe(F.col("t.film_id"))
    times = copies.alias("c").join(changes.alias("t"), same, "left")
    sold_out = F.when(F.col("out") == F.col("copies"), F.col("lasts"))
    share = lambda time, of: F.coalesce(F.sum(time), F.lit(0)) / F.nullif(of, F.lit(0))
    return times.groupBy("c.store_id", "c.film_id", "copies").agg(
        share(F.col("out") * F.col("lasts"), F.first("copies") * F.lit(length)).alias("out_share"),
        share(sold_out, F.lit(length)).alias("sold_out_share"),
    ).select("store_id", "film_id", "copies", "out_share", "sold_out_share")


def revenue_as_reported(
    rental: DataFrame, inventory: DataFrame, payment: DataFrame, rental_arrival: DataFrame, payment_arrival: DataFrame
) -> DataFrame:
    """Revenue of each rental month as every first-of-month report showed it.

    A report knows the rows that arrived before its date. Instead of building the
    fact once for each report, every payment is written with the reports between
    which it counted for a month: from when both it and that version of its
    rental had arrived, until a newer version did. Summing these changes over time
    gives all reports at once.
    """
    report = F.add_months(F.trunc("arrived_at", "month"), 1)  # the first that sees the row
    versions = with_arrivals(
        rental.select("rental_id", "last_update", "rental_date", "customer_id", "inventory_id").dropDuplicates(["rental_id", "last_update"]),
        rental_arrival, ["rental_id", "last_update"],
    ).withColumn("seen", report)
    payments = with_arrivals(
        payment.select("payment_id", "rental_id", "amount", "last_update"), payment_arrival, ["payment_id"]
    ).withColumn("seen", report)
    newer = Window.partitionBy("rental_id").orderBy(F.desc("last_update")).rowsBetween(Window.unboundedPreceding, -1)
    known = (
        versions.withColumn("until", F.min("seen").over(newer))
        .where("until IS NULL OR until > seen")
        .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .where(keep_condition())
        .select("rental_id", F.trunc("rental_date", "month").alias("rental_month"), F.col("seen").alias("version_seen"), "until")
    )
    counted = payments.join(known, "rental_id").withColumn("since", F.greatest("seen", "version_seen")).where("until IS NULL OR until > since")
    entry = lambda date, sign: F.struct(F.col(date).alias("report_date"), F.lit(sign).alias("sign"))
    changes = (
        counted.select("rental_month", "amount", F.inline(F.array(entry("since", 1), entry("until", -1))))
        .where("report_date IS NOT NULL")
        .groupBy("rental_month", "report_date")
        .agg(
            F.sum(F.col("amount") * F.col("sign")).alias("change"),
            F.sum("sign").alias("rows"),
            F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("amounts"),
        )
    )
    # From here on there is one row for each pair of months at most.
    last = versions.select("seen").union(payments.select("seen")).agg(F.max("seen").alias("last"))
    dates = (
        changes.groupBy("rental_month").agg(F.min("report_date").alias("first"))
        .join(F.broadcast(last), F.col("first") <= F.col("last"))
        .select("rental_month", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("report_date"))
    )
    so_far = Window.partitionBy("rental_month").orderBy("report_date")
    total = lambda column: F.coalesce(F.sum(column).over(so_far), F.lit(0))
    return (
        dates.join(changes, ["rental_month", "report_date"], "left")
        .select(
            "report_date", "rental_month",
            F.when(total("amounts") > 0, total("change")).cast(REVENUE).alias("revenue"),
            total("rows").alias("rentals"),
            F.coalesce("change", F.lit(0)).cast(REVENUE_CHANGE).alias("revenue_change"),
        )
        .where("rentals > 0")
    )
