"""How long homes stay on the market, with unsold listings counted as long as they were watched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A listing with one of these statuses has left the market.
OFF_MARKET = ["Closed", "Canceled", "Expired", "Withdrawn"]


def listing_spells(listings: DataFrame, sales: DataFrame, watched_until: str) -> DataFrame:
    """``listing_year``, ``days`` on the market and ``sold`` of each listing.

    A listing starts with its earliest ``ListingContractDate``. It ends with the
    earliest ``PurchaseContractDate`` of its sales. An unsold one ends with its last
    change if that took it off the market, else it's watched until ``watched_until``.
    Listings without both dates, or that end before they start, are left out.
    """
    off = F.coalesce(F.col("StandardStatus").isin(OFF_MARKET), F.lit(False))
    spells = (listings.where("ListingKey IS NOT NULL").groupBy("ListingKey")
              .agg(F.min("ListingContractDate").alias("start"), F.max(F.struct("ModificationTimestamp", off.alias("off"))).alias("last")))
    sold = sales.where("ListingKey IS NOT NULL").groupBy("ListingKey").agg(F.min("PurchaseContractDate").alias("contract"), F.lit(True).alias("sold"))
    unsold_end = F.when(F.col("last.off"), F.to_date("last.ModificationTimestamp")).otherwise(F.to_date(F.lit(watched_until)))
    return (spells.join(sold, "ListingKey", "left")
            .select("start", F.coalesce("sold", F.lit(False)).alias("sold"), F.when(F.col("sold"), F.col("contract")).otherwise(unsold_end).alias("end"))
            .select(F.year("start").alias("listing_year"), F.datediff("end", "start").alias("days"), "sold").where("days >= 0"))


def unsold_curve(spells: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate per ``listing_year``: the share still unsold after each day with a sale.

    Spells are counted per day first, so the windows see at most one row per day.
    """
    days = spells.groupBy("listing_year", "days").agg(F.count("*").alias("ended"), F.count_if("sold").alias("sold"))
    longest = Window.partitionBy("listing_year").orderBy(F.desc("days"))
    at_risk = days.withColumn("at_risk", F.sum("ended").over(longest)).where("sold > 0")
    so_far = Window.partitionBy("listing_year").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select("listing_year", F.col("days").alias("day"), "at_risk", "sold",
                          F.product(1 - F.col("sold") / F.col("at_risk")).over(so_far).alias("unsold_share"))
