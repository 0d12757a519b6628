"""Independent SQL statements of what the analyses return, for testing.

They run on DuckDB over the input tables, like those of ``plans.reference_sql``. The
price index has none, as SQL can't solve its equations; a dense solution tests it.
"""

from __future__ import annotations

from parcelworks.plans.reference_sql import (_BOTH_CHAIN, _CLEAN_SALES, _FENCES, _RATES, _SELECTED_LISTINGS, _SELECTED_SALES,
                                             _SOLD_CHAIN, _mean, _median)

_SOLD_LINES = "sold_lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM sold_iqr)"

_USABLE = """Latitude IS NOT NULL AND Longitude IS NOT NULL AND Latitude <> 0 AND Longitude <> 0 AND Longitude <= 0
    AND Latitude BETWEEN 32.5 AND 42.0 AND Longitude BETWEEN -124.5 AND -114.1"""

COMPARABLE_SALES = f"""WITH {_SELECTED_SALES}, {_SELECTED_LISTINGS}, {_RATES}, {_CLEAN_SALES},
latest AS (
  SELECT * FROM sel_listings WHERE ListingKey IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ListingKey ORDER BY ModificationTimestamp DESC NULLS LAST, source_file DESC NULLS LAST,
    StandardStatus DESC NULLS LAST, PropertySubType DESC NULLS LAST, LivingArea DESC NULLS LAST, Latitude DESC NULLS LAST,
    Longitude DESC NULLS LAST) = 1),
homes AS (
  SELECT * FROM latest WHERE StandardStatus = 'Active' AND {_USABLE}
    AND NOT EXISTS (SELECT 1 FROM sel_sales s WHERE s.ListingKey = latest.ListingKey)),
firsts AS (
  SELECT * FROM clean_sales
  QUALIFY ListingKey IS NULL OR row_number() OVER (PARTITION BY ListingKey ORDER BY source_file, line_no) = 1),
near AS (
  SELECT h.ListingKey, s.source_file, s.line_no, s.price_per_sqft,
    2 * 6371 * asin(sqrt(pow(sin(radians(s.Latitude - h.Latitude) / 2), 2)
      + cos(radians(h.Latitude)) * cos(radians(s.Latitude)) * pow(sin(radians(s.Longitude - h.Longitude) / 2), 2))) AS distance_km
  FROM homes h JOIN (SELECT * FROM firsts WHERE {_USABLE} AND year(CloseDate) = 2026) s
    ON s.PropertySubType = h.PropertySubType AND s.LivingArea BETWEEN 0.75 * h.LivingArea AND 1.25 * h.LivingArea)
SELECT ListingKey, CAST(row_number() OVER (PARTITION BY ListingKey ORDER BY distance_km, source_file, line_no) AS INT) AS comp_rank,
       source_file, line_no, distance_km, price_per_sqft
FROM near WHERE distance_km <= 10 QUALIFY comp_rank <= 5"""

UPDATE_REPORTS_FOR_NEW_MONTH = f"""WITH {_SELECTED_SALES}, {_RATES}, {_CLEAN_SALES}
SELECT year_month, count(*) AS sales_count, median(ClosePrice) AS median_close_price, median(DaysOnMarket) AS median_dom,
       bool_or(source_file = 'SoldExtract202612.csv') AS refreshed
FROM clean_sales GROUP BY 1"""

_FILTERS = ["City", "CountyOrParish", "PostalCode", "PropertySubType"]
_SETTINGS = [[f for i, f in enumerate(_FILTERS) if subset >> i & 1] for subset in range(16)]


def _figures(chosen: list[str]) -> str:
    keys = ", ".join(f if f in chosen else f"CAST(NULL AS VARCHAR) AS {f}" for f in _FILTERS)
    known = " AND ".join(["true", *(f"{f} IS NOT NULL" for f in chosen)])
    return f"""SELECT year_month, {keys}, {_median("ClosePrice", 4)} AS median_close_price, {_mean("DaysOnMarket", 4, 2)} AS mean_dom,
  {_mean("close_to_original_list_ratio", 4, 4)} AS mean_close_to_orig_list_ratio,
  count(ClosePrice) AS closed_sales_count, count(listed) AS new_listings_count
FROM both_kinds WHERE {known} GROUP BY {", ".join(["year_month", *chosen])}"""


FILTERABLE_MARKET_DASHBOARD = f"""WITH {_BOTH_CHAIN}, {_FENCES},
both_kinds AS (
  SELECT year_month, {", ".join(_FILTERS)}, ClosePrice, DaysOnMarket, close_to_original_list_ratio, NULL AS listed FROM sold_iqr
  UNION ALL SELECT year_month, {", ".join(_FILTERS)}, NULL, NULL, NULL, ListingKey FROM enriched_listings)
{" UNION ALL ".join(map(_figures, _SETTINGS))}"""

TIME_TO_SALE_CURVE = f"""WITH {_SELECTED_SALES}, {_SELECTED_LISTINGS},
listed AS (SELECT ListingKey, min(ListingContractDate) AS first_day, max(ModificationTimestamp) AS changed
           FROM sel_listings WHERE ListingKey IS NOT NULL GROUP BY 1),
gone AS (SELECT DISTINCT l.ListingKey FROM sel_listings l JOIN listed USING (ListingKey)
         WHERE ModificationTimestamp = changed AND StandardStatus IN ('Closed', 'Canceled', 'Expired', 'Withdrawn')),
bought AS (SELECT ListingKey, min(PurchaseContractDate) AS last_day FROM sel_sales WHERE ListingKey IS NOT NULL GROUP BY 1),
spells AS (
  SELECT year(first_day) AS listing_year, b.ListingKey IS NOT NULL AS was_sold,
    date_diff('day', first_day, CASE WHEN b.ListingKey IS NOT NULL THEN last_day WHEN g.ListingKey IS NOT NULL THEN CAST(changed AS DATE)
                                ELSE DATE '2026-12-31' END) AS days
  FROM listed LEFT JOIN bought b USING (ListingKey) LEFT JOIN gone g USING (ListingKey)),
sale_days AS (SELECT listing_year, days, count(*) AS sold FROM spells WHERE was_sold AND days >= 0 GROUP BY ALL),
risks AS (SELECT d.listing_year, d.days, d.sold, count(*) AS at_risk FROM sale_days d
          JOIN spells s ON s.listing_year = d.listing_year AND s.days >= d.days GROUP BY ALL)
SELECT r.listing_year, r.days AS day, r.at_risk, r.sold, product(1 - e.sold / e.at_risk) AS unsold_share
FROM risks r JOIN risks e ON e.listing_year = r.listing_year AND e.days <= r.days GROUP BY ALL"""

_MERGED = ["PropertyType", "CloseDate", "ClosePrice", "LivingArea", "BedroomsTotal", "City", "CountyOrParish", "PostalCode", "ListAgentEmail"]

MERGED_SALE_RECORDS = f"""WITH merged AS (
  SELECT ListingKey, count(*) AS lines, count(DISTINCT ClosePrice) > 1 OR count(DISTINCT CloseDate) > 1 AS conflicting,
    {", ".join(f"last({c} ORDER BY ModificationTimestamp, source_file, line_no) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _MERGED)}
  FROM sold_records WHERE ListingKey IS NOT NULL GROUP BY 1)
SELECT * EXCLUDE (PropertyType) FROM merged WHERE PropertyType = 'Residential'"""

OFFICE_MARKET_SHARE = f"""WITH {_SOLD_CHAIN}, {_FENCES}, {_SOLD_LINES},
sides AS (
  SELECT CountyOrParish, date_trunc('quarter', CloseDate) AS q, ListOfficeName AS office_name, 1 AS l, 0 AS b, ClosePrice FROM sold_lines
  UNION ALL SELECT CountyOrParish, date_trunc('quarter', CloseDate), BuyerOfficeName, 0, 1, ClosePrice FROM sold_lines),
offices AS (
  SELECT CountyOrParish, q, office_name, CAST(sum(l) AS BIGINT) AS listing_sides, CAST(sum(b) AS BIGINT) AS buyer_sides,
         sum(CAST(ClosePrice AS DECIMAL(24, 2))) AS volume
  FROM sides WHERE q IS NOT NULL AND CountyOrParish IS NOT NULL AND office_name IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT *, CAST(volume AS DOUBLE) / CAST(sum(volume) OVER (PARTITION BY CountyOrParish, q) AS DOUBLE) AS market_share,
         CAST(row_number() OVER (PARTITION BY CountyOrParish, q ORDER BY volume DESC, office_name) AS INT) AS share_rank
  FROM offices)
SELECT s.CountyOrParish, year(s.q) || '-Q' || quarter(s.q) AS quarter, s.office_name, s.listing_sides, s.buyer_sides,
       CAST(s.volume AS DOUBLE) AS volume, s.market_share, s.share_rank,
       coalesce(p.market_share, CASE WHEN EXISTS (SELECT 1 FROM shares o WHERE o.CountyOrParish = s.CountyOrParish
                                                  AND o.q = s.q - INTERVAL 3 MONTH) THEN 0.0 END) AS previous_share
FROM shares s LEFT JOIN shares p
  ON p.CountyOrParish = s.CountyOrParish AND p.office_name = s.office_name AND p.q = s.q - INTERVAL 3 MONTH"""
