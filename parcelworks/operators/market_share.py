"""Quarterly market shares of brokerages, on both sides of a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["CountyOrParish", "quarter"]


def office_market_share(sales: DataFrame) -> DataFrame:
    """Sides, volume, share, rank and previous share of every office in each county and quarter.

    A sale gives a side to its listing office and one to its buyer's. Sales without
    ``CloseDate`` or ``CountyOrParish`` and sides without an office are left out.
    Shares are of the volume in dollars. ``previous_share`` is that of the quarter
    before: 0 if only other offices sold then, NULL if none did. Volumes are summed
    as decimals, so ranks don't depend on the order of the rows.
    """
    number = F.year("CloseDate") * 4 + F.quarter("CloseDate") - 1
    sides = F.array(F.struct(F.col("ListOfficeName").alias("office_name"), F.lit(1).alias("listing"), F.lit(0).alias("buyer")),
                    F.struct(F.col("BuyerOfficeName").alias("office_name"), F.lit(0).alias("listing"), F.lit(1).alias("buyer")))
    offices = (sales.where("CloseDate IS NOT NULL AND CountyOrParish IS NOT NULL")
               .select("CountyOrParish", number.alias("quarter"), F.col("ClosePrice").cast("decimal(24,6)").alias("price"), F.inline(sides))
               .where("office_name IS NOT NULL").groupBy(*PLACE, "office_name")
               .agg(F.sum("listing").alias("listing_sides"), F.sum("buyer").alias("buyer_sides"), F.sum("price").alias("volume")))
    totals = offices.groupBy(*PLACE).agg(F.sum("volume").cast("double").alias("total"))
    ranked = Window.partitionBy(*PLACE).orderBy(F.desc("volume"), "office_name")
    shares = (offices.withColumn("share_rank", F.row_number().over(ranked)).join(totals, PLACE)
              .withColumn("volume", F.col("volume").cast("double")).withColumn("market_share", F.try_divide("volume", "total")))
    following = (F.col("quarter") + 1).alias("quarter")
    before = shares.select("CountyOrParish", following, "office_name", F.col("market_share").alias("share_before"))
    any_before = totals.select("CountyOrParish", following, F.lit(0.0).alias("none"))
    return (shares.join(before, [*PLACE, "office_name"], "left").join(any_before, PLACE, "left")
            .select("CountyOrParish", F.format_string("%d-Q%d", F.expr("quarter div 4"), F.expr("quarter % 4 + 1")).alias("quarter"), "office_name",
                    "listing_sides", "buyer_sides", "volume", "market_share", "share_rank", F.coalesce("share_before", "none").alias("previous_share")))
