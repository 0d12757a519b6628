"""Independent SQL statements of what the queries return, for testing.

They run on DuckDB over the input tables registered as views under their own
names (``sold_records``, ``listing_records``, ``rate_observations``,
``district_boundaries``, ``extract_files``). They are written from the rules
the queries implement, not from the Spark plans: the district match is a
brute-force test of every point against every edge whose y-range covers it,
without the band index. Each constant is one complete statement.
"""

from __future__ import annotations

# Rounding half to even on the binary value, as the queries do.
def _rnd(expr: str, digits: int) -> str:
    scale = 10 ** digits
    return f"(round_even(({expr}) * {scale}.0, 0) / {scale}.0)"


_SELECTED_SALES = """
sel_sales AS (
  SELECT * FROM sold_records
  WHERE NOT contains(lower(source_file), 'filled') AND PropertyType = 'Residential')"""

_SELECTED_LISTINGS = """
sel_listings AS (
  SELECT * FROM listing_records
  WHERE NOT contains(lower(source_file), 'filled') AND PropertyType = 'Residential')"""

_RATES = f"""
weekly AS (
  SELECT CAST(try_strptime(trim(observation_date), '%Y-%m-%d') AS DATE) AS date,
         CAST(trim(rate_text) AS DOUBLE) AS rate_30yr_fixed
  FROM rate_observations
  WHERE regexp_full_match(trim(rate_text), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
    AND try_strptime(trim(observation_date), '%Y-%m-%d') IS NOT NULL),
monthly AS (
  SELECT strftime(date, '%Y-%m') AS year_month,
         {_rnd("avg(CAST(rate_30yr_fixed AS DECIMAL(18,6)))", 4)} AS rate_30yr_fixed
  FROM weekly GROUP BY 1)"""

_VALID = """ListPrice > 0 AND (OriginalListPrice IS NULL OR OriginalListPrice > 0)
    AND (LivingArea IS NULL OR (LivingArea > 0 AND LivingArea <= 20000)) AND DaysOnMarket >= 0"""

_CLEAN_SALES = f"""
sales_rated AS (
  SELECT s.*, coalesce(strftime(s.CloseDate, '%Y-%m'), 'NaT') AS year_month, m.rate_30yr_fixed
  FROM sel_sales s LEFT JOIN monthly m ON m.year_month = coalesce(strftime(s.CloseDate, '%Y-%m'), 'NaT')),
clean_sales AS (
  SELECT *,
    {_rnd("ClosePrice / nullif(LivingArea, 0)", 2)} AS price_per_sqft,
    {_rnd("ClosePrice / nullif(ListPrice, 0)", 4)} AS list_to_close_ratio,
    {_rnd("ClosePrice / nullif(OriginalListPrice, 0)", 4)} AS close_to_original_list_ratio,
    CASE WHEN DaysOnMarket > 0 AND DaysOnMarket <= 7 THEN '0-7 days'
         WHEN DaysOnMarket > 7 AND DaysOnMarket <= 30 THEN '8-30 days'
         WHEN DaysOnMarket > 30 AND DaysOnMarket <= 90 THEN '31-90 days'
         WHEN DaysOnMarket > 90 THEN '90+ days' END AS dom_bucket,
    date_diff('day', ListingContractDate, PurchaseContractDate) AS listing_to_contract_days,
    date_diff('day', PurchaseContractDate, CloseDate) AS contract_to_close_days
  FROM sales_rated
  WHERE ClosePrice > 0 AND {_VALID})"""

_CLEAN_LISTINGS = f"""
listings_rated AS (
  SELECT l.*, coalesce(strftime(l.ListingContractDate, '%Y-%m'), 'NaT') AS year_month, m.rate_30yr_fixed
  FROM sel_listings l
  LEFT JOIN monthly m ON m.year_month = coalesce(strftime(l.ListingContractDate, '%Y-%m'), 'NaT')),
clean_listings AS (
  SELECT *, row_number() OVER () AS _line,
    {_rnd("ListPrice / nullif(LivingArea, 0)", 2)} AS price_per_sqft,
    {_rnd("OriginalListPrice - ListPrice", 2)} AS price_reduction,
    CASE WHEN DaysOnMarket > 0 AND DaysOnMarket <= 7 THEN '0-7 days'
         WHEN DaysOnMarket > 7 AND DaysOnMarket <= 30 THEN '8-30 days'
         WHEN DaysOnMarket > 30 AND DaysOnMarket <= 90 THEN '31-90 days'
         WHEN DaysOnMarket > 90 THEN '90+ days' END AS dom_bucket
  FROM listings_rated
  WHERE {_VALID})"""

_EDGES = """
districts AS (
  SELECT feature_id, DistrictName, coordinates FROM district_boundaries WHERE DistrictType = 'Unified'),
parts AS (
  SELECT feature_id, DistrictName, coordinates, unnest(generate_series(1, len(coordinates))) AS part
  FROM districts),
rings AS (SELECT feature_id, DistrictName, part, unnest(coordinates[part]) AS ring FROM parts),
edge_ix AS (SELECT *, unnest(generate_series(1, len(ring) - 1)) AS i FROM rings),
edges AS (
  SELECT feature_id, DistrictName, part, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM edge_ix)"""


def _inside(points: str, key: str) -> str:
    """District matches of ``points`` (columns ``key``, px, py) by brute force."""
    return f"""
hits_{points} AS (
  SELECT {key}, e.feature_id, e.part, e.DistrictName,
    sum(CASE WHEN ((e.y1 > p.py) <> (e.y2 > p.py))
              AND p.px < e.x1 + (p.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings,
    sum(CASE WHEN (e.x2 - e.x1) * (p.py - e.y1) = (e.y2 - e.y1) * (p.px - e.x1)
              AND p.px >= least(e.x1, e.x2) AND p.px <= greatest(e.x1, e.x2) THEN 1 ELSE 0 END) AS on_edge
  FROM {points} p JOIN edges e ON p.py >= least(e.y1, e.y2) AND p.py <= greatest(e.y1, e.y2)
  GROUP BY ALL),
inside_{points} AS (
  SELECT DISTINCT {key.replace("p.", "")}, feature_id, DistrictName FROM hits_{points}
  WHERE crossings % 2 = 1 AND on_edge = 0)"""


_ENRICHED_SOLD = f"""
sale_points AS (
  SELECT source_file, line_no, Longitude AS px, Latitude AS py FROM clean_sales
  WHERE Longitude IS NOT NULL AND Latitude IS NOT NULL),
{_inside("sale_points", "p.source_file, p.line_no")},
enriched_sold AS (
  SELECT c.*, i.DistrictName FROM clean_sales c
  LEFT JOIN inside_sale_points i ON c.source_file = i.source_file AND c.line_no = i.line_no)"""

_ENRICHED_LISTINGS = f"""
listing_points AS (
  SELECT _line, Longitude AS px, Latitude AS py FROM clean_listings
  WHERE Longitude IS NOT NULL AND Latitude IS NOT NULL),
{_inside("listing_points", "p._line")},
enriched_listings AS (
  SELECT c.*, i.DistrictName FROM clean_listings c
  LEFT JOIN inside_listing_points i ON c._line = i._line)"""

_SOLD_CHAIN = ",".join([_SELECTED_SALES, _RATES, _CLEAN_SALES, _EDGES, _ENRICHED_SOLD])
_BOTH_CHAIN = ",".join([_SELECTED_SALES, _SELECTED_LISTINGS, _RATES, _CLEAN_SALES, _CLEAN_LISTINGS,
                        _EDGES, _ENRICHED_SOLD, _ENRICHED_LISTINGS])


def _median(c: str, d: int) -> str:
    return _rnd(f"median({c})", d)


def _mean(c: str, d: int, s: int) -> str:
    return _rnd(f"avg(CAST({c} AS DECIMAL(18,{s})))", d)


_FENCES = f"""
quart AS (
  SELECT {", ".join(f"quantile_cont({f}, [0.25, 0.75]) AS q_{f}" for f in
                    ["ClosePrice", "LivingArea", "DaysOnMarket", "price_per_sqft", "list_to_close_ratio"])}
  FROM enriched_sold),
fences AS (
  SELECT {", ".join(
      f"{_rnd(f'q_{f}[1]', 6)} AS q1_{f}, {_rnd(f'q_{f}[2]', 6)} AS q3_{f}" for f in
      ["ClosePrice", "LivingArea", "DaysOnMarket", "price_per_sqft", "list_to_close_ratio"])}
  FROM quart),
flagged AS (
  SELECT e.*, {", ".join(
      f"coalesce(e.{f} < q1_{f} - 1.5 * (q3_{f} - q1_{f}) OR e.{f} > q3_{f} + 1.5 * (q3_{f} - q1_{f}), false)"
      f" AS {f}_outlier_flag" for f in
      ["ClosePrice", "LivingArea", "DaysOnMarket", "price_per_sqft", "list_to_close_ratio"])}
  FROM enriched_sold e, fences),
sold_iqr AS (
  SELECT * FROM flagged
  WHERE NOT (ClosePrice_outlier_flag OR LivingArea_outlier_flag OR DaysOnMarket_outlier_flag
             OR price_per_sqft_outlier_flag OR list_to_close_ratio_outlier_flag))"""

MONTHLY_RATES = f"WITH {_RATES} SELECT * FROM monthly ORDER BY year_month"

ATTACH_RATES = f"""WITH {_SELECTED_SALES}, {_RATES}, {_CLEAN_SALES}
SELECT source_file, line_no, year_month, rate_30yr_fixed FROM sales_rated"""

CLEAN_SOLD = f"""WITH {_SELECTED_SALES}, {_RATES}, {_CLEAN_SALES}
SELECT source_file, line_no, ClosePrice, LivingArea, DaysOnMarket FROM clean_sales"""

ATTACH_DISTRICT = f"WITH {_SOLD_CHAIN} SELECT source_file, line_no, DistrictName FROM enriched_sold"

ENRICHED_SOLD = f"""WITH {_SOLD_CHAIN}
SELECT source_file, line_no, year_month, rate_30yr_fixed, price_per_sqft, list_to_close_ratio,
       close_to_original_list_ratio, dom_bucket, DistrictName FROM enriched_sold"""

ENRICHED_LISTINGS = f"""WITH {_SELECTED_SALES}, {_SELECTED_LISTINGS}, {_RATES}, {_CLEAN_SALES},
{_CLEAN_LISTINGS}, {_EDGES}, {_ENRICHED_LISTINGS}
SELECT ListingKey, year_month, rate_30yr_fixed, price_per_sqft, price_reduction,
       {_rnd("price_reduction / nullif(OriginalListPrice, 0) * 100", 2)} AS price_reduction_pct,
       dom_bucket, DistrictName FROM enriched_listings"""

MONTHLY_PRICE_VS_RATE = f"""WITH {_SOLD_CHAIN}
SELECT year_month, {_median("ClosePrice", 2)} AS median_close_price,
       {_median("ListPrice", 2)} AS median_list_price,
       {_median("price_per_sqft", 2)} AS median_price_per_sqft,
       {_mean("rate_30yr_fixed", 2, 4)} AS avg_rate_30yr,
       CAST(count(ClosePrice) AS BIGINT) AS sales_count
FROM enriched_sold GROUP BY year_month ORDER BY year_month"""

MONTHLY_DOM_TRENDS = f"""WITH {_SOLD_CHAIN}
SELECT year_month, {_median("DaysOnMarket", 2)} AS median_dom, {_mean("DaysOnMarket", 2, 2)} AS mean_dom,
       CAST(count(DaysOnMarket) AS BIGINT) AS count
FROM enriched_sold GROUP BY year_month ORDER BY year_month"""


def _segment(key: str, top: int | None) -> str:
    limit = f"ORDER BY sales_count DESC, {key} LIMIT {top}" if top else "ORDER BY sales_count DESC"
    return f"""WITH {_SOLD_CHAIN}
SELECT {key}, CAST(count(ClosePrice) AS BIGINT) AS sales_count,
       {_median("ClosePrice", 2)} AS median_close_price, {_median("DaysOnMarket", 2)} AS median_dom,
       {_median("price_per_sqft", 2)} AS median_price_per_sqft,
       {_median("close_to_original_list_ratio", 2)} AS median_close_to_orig,
       {_median("list_to_close_ratio", 2)} AS median_list_to_close
FROM enriched_sold WHERE {key} IS NOT NULL GROUP BY {key} {limit}"""


SEGMENT_BY_COUNTY = _segment("CountyOrParish", None)
SEGMENT_BY_SUBTYPE = _segment("PropertySubType", None)
SEGMENT_BY_LIST_OFFICE = _segment("ListOfficeName", 50)
SEGMENT_BY_MLS_AREA = _segment("MLSAreaMajor", 50)
SEGMENT_BY_BUYER_OFFICE = _segment("BuyerOfficeName", 50)


def _place(key: str) -> str:
    return f"""WITH {_SOLD_CHAIN}
SELECT {key}, {_median("ClosePrice", 2)} AS median_close_price,
       {_median("price_per_sqft", 2)} AS median_price_per_sqft, {_median("DaysOnMarket", 2)} AS median_dom,
       CAST(count(ClosePrice) AS BIGINT) AS sales_count
FROM enriched_sold WHERE {key} IS NOT NULL GROUP BY {key} ORDER BY sales_count DESC"""


PRICE_BY_COUNTY = _place("CountyOrParish")
PRICE_BY_SCHOOL_DISTRICT = _place("DistrictName")

DOM_DISTRIBUTION_BY_COUNTY = f"""WITH {_SOLD_CHAIN}
SELECT CountyOrParish, dom_bucket, CAST(count(*) AS BIGINT) AS count FROM enriched_sold
WHERE CountyOrParish IS NOT NULL AND dom_bucket IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""

PRICE_PER_SQFT_MONTHLY = f"""WITH {_SOLD_CHAIN}
SELECT year_month, {_median("price_per_sqft", 2)} AS median_price_per_sqft,
       {_mean("price_per_sqft", 2, 2)} AS mean_price_per_sqft, CAST(count(price_per_sqft) AS BIGINT) AS count
FROM enriched_sold GROUP BY year_month ORDER BY year_month"""

LIST_TO_CLOSE_RATIO_MONTHLY = f"""WITH {_SOLD_CHAIN}
SELECT year_month, {_mean("list_to_close_ratio", 4, 4)} AS mean_list_to_close,
       {_median("list_to_close_ratio", 4)} AS median_list_to_close,
       CAST(count(list_to_close_ratio) AS BIGINT) AS count
FROM enriched_sold GROUP BY year_month ORDER BY year_month"""

TOP_CITIES_BY_SALES = f"""WITH {_SOLD_CHAIN}
SELECT City, CAST(count(ClosePrice) AS BIGINT) AS sales_count, {_median("ClosePrice", 2)} AS median_close_price,
       {_median("price_per_sqft", 2)} AS median_price_per_sqft, {_median("DaysOnMarket", 2)} AS median_dom,
       {_mean("list_to_close_ratio", 2, 4)} AS avg_list_to_close
FROM enriched_sold WHERE City IS NOT NULL GROUP BY City ORDER BY sales_count DESC, City LIMIT 100"""

_INVENTORY = """
inv_l AS (SELECT year_month, count(*) AS n FROM enriched_listings GROUP BY 1),
inv_s AS (SELECT year_month, count(*) AS n FROM enriched_sold GROUP BY 1),
inventory AS (
  SELECT coalesce(l.year_month, s.year_month) AS year_month, CAST(coalesce(l.n, 0) AS BIGINT) AS new_listings,
         CAST(coalesce(s.n, 0) AS BIGINT) AS sales_count
  FROM inv_l l FULL OUTER JOIN inv_s s ON l.year_month = s.year_month)"""

MONTHLY_INVENTORY_VS_SALES = f"WITH {_BOTH_CHAIN}, {_INVENTORY} SELECT * FROM inventory ORDER BY year_month"

MONTHLY_ABSORPTION_RATE = f"""WITH {_BOTH_CHAIN}, {_INVENTORY}
SELECT *, {_rnd("sales_count / nullif(new_listings, 0)", 4)} AS absorption_rate FROM inventory
ORDER BY year_month"""

TOP_DISTRICTS = f"""WITH {_BOTH_CHAIN},
ts AS (SELECT 'sold' AS table_name, DistrictName, CAST(count(*) AS BIGINT) AS rows FROM enriched_sold
       WHERE DistrictName IS NOT NULL GROUP BY 2 ORDER BY rows DESC, DistrictName LIMIT 10),
tl AS (SELECT 'listings' AS table_name, DistrictName, CAST(count(*) AS BIGINT) AS rows FROM enriched_listings
       WHERE DistrictName IS NOT NULL GROUP BY 2 ORDER BY rows DESC, DistrictName LIMIT 10)
SELECT * FROM ts UNION ALL SELECT * FROM tl"""

MARKET_SUMMARY = f"""WITH {_SOLD_CHAIN}
SELECT min(year_month) AS first_month, max(year_month) AS last_month,
       median(ClosePrice) AS median_close_price, median(DaysOnMarket) AS median_dom,
       median(price_per_sqft) AS median_price_per_sqft, avg(CAST(rate_30yr_fixed AS DECIMAL(18,4))) AS mean_rate
FROM enriched_sold"""

IQR_FENCES = f"""WITH {_SOLD_CHAIN}, {_FENCES}
{" UNION ALL ".join(
    f"SELECT '{f}' AS field, q1_{f} AS q1, q3_{f} AS q3, q3_{f} - q1_{f} AS iqr, "
    f"q1_{f} - 1.5 * (q3_{f} - q1_{f}) AS lower_fence, q3_{f} + 1.5 * (q3_{f} - q1_{f}) AS upper_fence FROM fences"
    for f in ["ClosePrice", "LivingArea", "DaysOnMarket", "price_per_sqft", "list_to_close_ratio"])}"""

OUTLIER_FREE_SOLD = f"""WITH {_SOLD_CHAIN}, {_FENCES}
SELECT source_file, line_no, DistrictName, false AS any_outlier_flag FROM sold_iqr"""

MONTHLY_MARKET_TRENDS = f"""WITH {_SOLD_CHAIN}, {_FENCES}
SELECT year_month, {_median("ClosePrice", 4)} AS median_close_price, {_mean("ClosePrice", 4, 2)} AS mean_close_price,
       {_median("ListPrice", 4)} AS median_list_price, {_median("OriginalListPrice", 4)} AS median_original_list_price,
       {_median("DaysOnMarket", 4)} AS median_dom, {_mean("DaysOnMarket", 4, 2)} AS mean_dom,
       {_median("price_per_sqft", 4)} AS median_price_per_sqft,
       {_mean("close_to_original_list_ratio", 4, 4)} AS mean_close_to_orig_list_ratio,
       {_median("close_to_original_list_ratio", 4)} AS median_close_to_orig_list_ratio,
       {_mean("rate_30yr_fixed", 4, 4)} AS avg_rate_30yr_fixed,
       CAST(count(ClosePrice) AS BIGINT) AS closed_sales_count
FROM sold_iqr GROUP BY year_month ORDER BY year_month"""

MONTHLY_NEW_LISTINGS = f"""WITH {_BOTH_CHAIN}
SELECT year_month, CAST(count(ListingKey) AS BIGINT) AS new_listings_count,
       {_median("ListPrice", 2)} AS median_list_price
FROM enriched_listings GROUP BY year_month ORDER BY year_month"""


def _sellers(keys: str, extra: str, order: str) -> str:
    return f"""WITH {_SOLD_CHAIN}, {_FENCES}
SELECT {keys}, CAST(count(ClosePrice) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(CAST(ClosePrice AS DECIMAL(24,2))), 0) AS DOUBLE) AS total_sales_volume,
       {_median("ClosePrice", 2)} AS median_close_price, {_median("DaysOnMarket", 2)} AS median_dom,
       {_median("price_per_sqft", 2)} AS median_price_per_sqft,
       {_mean("close_to_original_list_ratio", 2, 4)} AS avg_close_to_orig{extra}
FROM sold_iqr WHERE {" AND ".join(k.strip() + " IS NOT NULL" for k in keys.split(","))}
GROUP BY {keys} ORDER BY {order} DESC, {keys} LIMIT 100"""


_AGENT_EXTRA = """,
       arg_min(ListOfficeName, (Latitude IS NULL OR Longitude IS NULL, source_file, line_no))
         FILTER (WHERE ListOfficeName IS NOT NULL) AS office_name,
       mode(CountyOrParish ORDER BY CountyOrParish) AS county, mode(City ORDER BY City) AS city"""

TOP_LISTING_AGENTS = _sellers("ListAgentFullName, ListAgentEmail", _AGENT_EXTRA, "total_sales_volume")
TOP_AGENTS_BY_UNITS = _sellers("ListAgentFullName, ListAgentEmail", _AGENT_EXTRA, "units_sold")
TOP_LISTING_OFFICES = _sellers(
    "ListOfficeName", ",\n       CAST(count(DISTINCT ListAgentFullName) AS BIGINT) AS unique_agents",
    "total_sales_volume")
TOP_OFFICES_BY_UNITS = _sellers(
    "ListOfficeName", ",\n       CAST(count(DISTINCT ListAgentFullName) AS BIGINT) AS unique_agents",
    "units_sold")

_ZIP_KEYS = "PostalCode, year_month, CountyOrParish, City"
_ZIP_WHERE = " AND ".join(f"{k.strip()} IS NOT NULL" for k in _ZIP_KEYS.split(","))

ZIPCODE_MEDIAN_PRICE = f"""WITH {_SOLD_CHAIN}, {_FENCES}
SELECT {_ZIP_KEYS}, {_median("ClosePrice", 2)} AS median_close_price,
       {_median("price_per_sqft", 2)} AS median_price_per_sqft, CAST(count(ClosePrice) AS BIGINT) AS homes_sold
FROM sold_iqr WHERE {_ZIP_WHERE} GROUP BY ALL ORDER BY {_ZIP_KEYS}"""

ZIPCODE_HOMES_SOLD = f"""WITH {_SOLD_CHAIN}, {_FENCES}
SELECT {_ZIP_KEYS}, CAST(count(ClosePrice) AS BIGINT) AS homes_sold,
       {_median("ClosePrice", 2)} AS median_close_price, {_median("DaysOnMarket", 2)} AS median_dom
FROM sold_iqr WHERE {_ZIP_WHERE} GROUP BY ALL ORDER BY {_ZIP_KEYS}"""

SLICED_MARKET_TRENDS = MONTHLY_MARKET_TRENDS.replace(
    "FROM sold_iqr GROUP BY year_month",
    "FROM sold_iqr WHERE City = 'Port Alder' AND year_month BETWEEN '2025-01' AND '2025-12' GROUP BY year_month")

ZIPCODE_HEATMAP = f"""WITH {_SOLD_CHAIN}, {_FENCES}
SELECT PostalCode, {_median("ClosePrice", 2)} AS median_close_price, CAST(count(ClosePrice) AS BIGINT) AS homes_sold
FROM sold_iqr WHERE PostalCode IS NOT NULL AND year_month BETWEEN '2026-01' AND '2026-12'
GROUP BY PostalCode ORDER BY PostalCode"""

FILE_MANIFEST = """
SELECT file_name, CASE WHEN starts_with(file_name, 'SoldExtract') THEN 'sold' ELSE 'listing' END AS kind,
       NOT contains(lower(file_name), 'filled') AS selected,
       CAST(row_number() OVER (PARTITION BY starts_with(file_name, 'SoldExtract')
                               ORDER BY file_name COLLATE "C") AS INTEGER) AS file_order
FROM extract_files
WHERE (starts_with(file_name, 'SoldExtract') OR starts_with(file_name, 'ListingExtract'))
  AND ends_with(file_name, '.csv')"""

ROWS_PER_FILE = """
WITH lines AS (
  SELECT 'sold' AS kind, source_file FROM sold_records
  UNION ALL SELECT 'listing', source_file FROM listing_records),
kept AS (SELECT * FROM lines WHERE NOT contains(lower(source_file), 'filled'))
SELECT kind, source_file, CAST(count(*) AS BIGINT) AS rows FROM kept GROUP BY kind, source_file
UNION ALL SELECT kind, NULL, CAST(count(*) AS BIGINT) FROM kept GROUP BY kind"""

READ_RATE_SERIES = f"WITH {_RATES} SELECT date, rate_30yr_fixed FROM weekly"

LATEST_RATE_MONTHS = f"""WITH {_RATES}
SELECT * FROM (SELECT * FROM monthly ORDER BY year_month DESC LIMIT 6) ORDER BY year_month"""

RATE_SERIES_SUMMARY = f"""WITH {_RATES}
SELECT CAST(count(*) AS BIGINT) AS observations, min(date) AS first_date, max(date) AS last_date,
       min(rate_30yr_fixed) AS min_rate, max(rate_30yr_fixed) AS max_rate,
       CAST(count(DISTINCT strftime(date, '%Y-%m')) AS BIGINT) AS months FROM weekly"""

TIMELINE_FLAGS = f"""WITH {_SELECTED_SALES}, {_RATES}, {_CLEAN_SALES}
SELECT source_file, line_no,
       coalesce(ListingContractDate > CloseDate, false) AS listing_after_close_flag,
       coalesce(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag,
       coalesce(ListingContractDate > CloseDate, false) OR coalesce(PurchaseContractDate > CloseDate, false)
         AS negative_timeline_flag
FROM clean_sales"""

_GEO = """
       (Latitude IS NULL OR Longitude IS NULL) AS missing_coords_flag,
       coalesce(Latitude = 0 OR Longitude = 0, false) AS zero_coords_flag,
       coalesce(Longitude > 0, false) AS positive_longitude_flag,
       coalesce(NOT (Latitude IS NULL OR Longitude IS NULL) AND NOT coalesce(Latitude = 0 OR Longitude = 0, false)
         AND NOT coalesce(Longitude > 0, false)
         AND (Latitude < 32.5 OR Latitude > 42.0 OR Longitude < -124.5 OR Longitude > -114.1), false)
         AS out_of_state_flag"""

GEO_FLAGS = f"""WITH {_SELECTED_SALES}, {_RATES}, {_CLEAN_SALES}
SELECT source_file, line_no, {_GEO} FROM clean_sales"""

NEGATIVE_ROOM_FLAGS = f"""WITH {_SELECTED_SALES}, {_RATES}, {_CLEAN_SALES}
SELECT source_file, line_no, coalesce(BedroomsTotal < 0, false) AS negative_bedrooms_flag,
       coalesce(BathroomsTotalInteger < 0, false) AS negative_bathrooms_flag FROM clean_sales"""

LISTING_QUALITY_FLAGS = f"""WITH {_SELECTED_SALES}, {_SELECTED_LISTINGS}, {_RATES}, {_CLEAN_SALES},
{_CLEAN_LISTINGS}
SELECT ListingKey, Latitude, Longitude, {_GEO},
       coalesce(BedroomsTotal < 0, false) AS negative_bedrooms_flag,
       coalesce(BathroomsTotalInteger < 0, false) AS negative_bathrooms_flag FROM clean_listings"""

FILTER_FUNNEL = f"""WITH {_SELECTED_SALES}, {_SELECTED_LISTINGS},
s AS (SELECT
  coalesce(ClosePrice > 0, false) AS r1, coalesce(ListPrice > 0, false) AS r2,
  coalesce(OriginalListPrice IS NULL OR OriginalListPrice > 0, false) AS r3,
  coalesce(LivingArea IS NULL OR (LivingArea > 0 AND LivingArea <= 20000), false) AS r4,
  coalesce(DaysOnMarket >= 0, false) AS r5 FROM sel_sales),
l AS (SELECT
  coalesce(ListPrice > 0, false) AS r1,
  coalesce(OriginalListPrice IS NULL OR OriginalListPrice > 0, false) AS r2,
  coalesce(LivingArea IS NULL OR (LivingArea > 0 AND LivingArea <= 20000), false) AS r3,
  coalesce(DaysOnMarket >= 0, false) AS r4 FROM sel_listings)
SELECT 'sold' AS table_name, 1 AS step, 'close_price' AS rule,
       CAST(count(*) FILTER (WHERE NOT r1) AS BIGINT) AS removed, CAST(count(*) FILTER (WHERE r1) AS BIGINT) AS remaining FROM s
UNION ALL SELECT 'sold', 2, 'list_price', count(*) FILTER (WHERE r1 AND NOT r2), count(*) FILTER (WHERE r1 AND r2) FROM s
UNION ALL SELECT 'sold', 3, 'original_list_price', count(*) FILTER (WHERE r1 AND r2 AND NOT r3),
  count(*) FILTER (WHERE r1 AND r2 AND r3) FROM s
UNION ALL SELECT 'sold', 4, 'living_area', count(*) FILTER (WHERE r1 AND r2 AND r3 AND NOT r4),
  count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4) FROM s
UNION ALL SELECT 'sold', 5, 'days_on_market', count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND NOT r5),
  count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND r5) FROM s
UNION ALL SELECT 'listings', 1, 'list_price', count(*) FILTER (WHERE NOT r1), count(*) FILTER (WHERE r1) FROM l
UNION ALL SELECT 'listings', 2, 'original_list_price', count(*) FILTER (WHERE r1 AND NOT r2),
  count(*) FILTER (WHERE r1 AND r2) FROM l
UNION ALL SELECT 'listings', 3, 'living_area', count(*) FILTER (WHERE r1 AND r2 AND NOT r3),
  count(*) FILTER (WHERE r1 AND r2 AND r3) FROM l
UNION ALL SELECT 'listings', 4, 'days_on_market', count(*) FILTER (WHERE r1 AND r2 AND r3 AND NOT r4),
  count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4) FROM l"""

DOM_BUCKET_DISTRIBUTION = f"""WITH {_SELECTED_SALES}, {_RATES}, {_CLEAN_SALES},
labels(dom_bucket, bucket_order) AS (VALUES ('0-7 days', 1), ('8-30 days', 2), ('31-90 days', 3), ('90+ days', 4))
SELECT l.dom_bucket, l.bucket_order, CAST(count(c.dom_bucket) AS BIGINT) AS count
FROM labels l LEFT JOIN clean_sales c ON c.dom_bucket = l.dom_bucket GROUP BY ALL ORDER BY bucket_order"""

DISTINCT_PROPERTY_TYPES = f"""WITH {_SELECTED_SALES}, {_SELECTED_LISTINGS}
SELECT DISTINCT 'sold' AS table_name, PropertyType FROM sel_sales
UNION ALL SELECT DISTINCT 'listings', PropertyType FROM sel_listings"""

UNIFIED_DISTRICTS = """
SELECT feature_id, DistrictName, CountyName, coordinates FROM district_boundaries WHERE DistrictType = 'Unified'"""

READ_BOUNDARIES = """
SELECT feature_id, DistrictName, DistrictType, CountyName, CAST(len(coordinates) AS INTEGER) AS part_count,
       CAST(list_sum([len(r) FOR r IN coordinates]) AS INTEGER) AS ring_count,
       CAST(list_sum([list_sum([len(v) FOR v IN r]) FOR r IN coordinates]) AS INTEGER) AS vertex_count
FROM district_boundaries"""


# Columns of the stored extract tables, in stored order.
_SOLD_COLUMNS = [
    "source_file", "line_no", "ListingKey", "PropertyType", "PropertySubType", "CloseDate",
    "ListingContractDate", "PurchaseContractDate", "ContractStatusChangeDate", "ModificationTimestamp",
    "ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "LotSizeAcres", "YearBuilt", "DaysOnMarket",
    "BedroomsTotal", "BathroomsTotalInteger", "Latitude", "Longitude", "CountyOrParish", "City", "PostalCode",
    "MLSAreaMajor", "ListAgentFullName", "ListAgentEmail", "ListOfficeName", "BuyerOfficeName",
    "ShowingInstructions", "PublicRemarks"]
_LISTING_COLUMNS = [
    "source_file", "ListingKey", "PropertyType", "PropertySubType", "StandardStatus", "ListingContractDate",
    "ModificationTimestamp", "ListPrice", "OriginalListPrice", "LivingArea", "DaysOnMarket", "BedroomsTotal",
    "BathroomsTotalInteger", "Latitude", "Longitude", "City", "CountyOrParish", "PostalCode",
    "ListAgentFullName", "ListOfficeName", "PublicRemarks"]


def _missing(table: str, source: str, columns: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
             f"CAST(count(*) - count(\"{c}\") AS BIGINT) AS missing_count, "
             f"CAST(count(*) AS DOUBLE) AS n FROM {source}" for c in columns]
    return " UNION ALL ".join(parts)


MISSING_VALUE_REPORT = f"""WITH {_SELECTED_SALES}, {_SELECTED_LISTINGS},
m AS ({_missing("sold", "sel_sales", _SOLD_COLUMNS)} UNION ALL {_missing("listings", "sel_listings", _LISTING_COLUMNS)})
SELECT table_name, column_name, missing_count, {_rnd("missing_count / n * 100", 2)} AS missing_percent FROM m"""

PROFILE_EXTRACTS = MISSING_VALUE_REPORT

HIGH_MISSING_COLUMNS = f"SELECT * FROM ({MISSING_VALUE_REPORT}) WHERE missing_percent > 90"

DROP_SPARSE_COLUMNS = f"""WITH {_SELECTED_SALES}, {_SELECTED_LISTINGS}, {_RATES}, {_CLEAN_SALES}, {_CLEAN_LISTINGS},
m AS ({_missing("sold", "sales_rated", _SOLD_COLUMNS + ["year_month", "rate_30yr_fixed"])} UNION ALL
      {_missing("listings", "listings_rated", _LISTING_COLUMNS + ["year_month", "rate_30yr_fixed"])})
SELECT table_name, column_name, missing_count / n * 100 AS missing_percent FROM m
WHERE missing_count / n * 100 > 90"""


def _numeric(table: str, source: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, "
        f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS median, "
        f"avg(CAST({c} AS DECIMAL(18,2))) AS mean, quantile_cont({c}, 0.75) AS p75, "
        f"CAST(max({c}) AS DOUBLE) AS max FROM {source}" for c in columns)


NUMERIC_SUMMARY = f"""WITH {_SELECTED_SALES}, {_SELECTED_LISTINGS}
{_numeric("sold", "sel_sales", ["ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "DaysOnMarket"])}
UNION ALL {_numeric("listings", "sel_listings", ["ListPrice", "OriginalListPrice", "LivingArea", "DaysOnMarket"])}"""

_FLAG_ROWS = f"""
flag_rows AS (
  SELECT coalesce(ListingContractDate > CloseDate, false) AS listing_after_close_flag,
         coalesce(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag,
         coalesce(ListingContractDate > CloseDate, false) OR coalesce(PurchaseContractDate > CloseDate, false)
           AS negative_timeline_flag,
         {_GEO},
         coalesce(BedroomsTotal < 0, false) AS negative_bedrooms_flag,
         coalesce(BathroomsTotalInteger < 0, false) AS negative_bathrooms_flag
  FROM enriched_sold)"""

_FLAG_NAMES = ["listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag",
               "missing_coords_flag", "zero_coords_flag", "positive_longitude_flag", "out_of_state_flag",
               "negative_bedrooms_flag", "negative_bathrooms_flag"]
_ANY_FLAG = " OR ".join(_FLAG_NAMES)

FLAG_SUMMARY = f"""WITH {_SOLD_CHAIN}, {_FLAG_ROWS},
counts AS (
  {" UNION ALL ".join(f"SELECT '{f}' AS flag, count(*) FILTER (WHERE {f}) AS c, count(*) AS n FROM flag_rows"
                      for f in _FLAG_NAMES)}
  UNION ALL SELECT 'any_flag', count(*) FILTER (WHERE {_ANY_FLAG}), count(*) FROM flag_rows
  UNION ALL SELECT 'clean', count(*) FILTER (WHERE NOT ({_ANY_FLAG})), count(*) FROM flag_rows)
SELECT flag, CAST(c AS BIGINT) AS flagged_count, {_rnd("c / n * 100", 2)} AS flagged_percent FROM counts"""


def _feature(source: str, c: str, scale: int) -> str:
    return (f"SELECT '{c}' AS feature, CAST(count({c}) AS BIGINT) AS non_null_count, "
            f"CAST(median({c}) AS DOUBLE) AS median, avg(CAST({c} AS DECIMAL(18,{scale}))) AS mean, "
            f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM {source}")


FEATURE_SUMMARY = f"""WITH {_SOLD_CHAIN},
line_features AS (
  SELECT *, {_rnd("OriginalListPrice - ListPrice", 2)} AS price_reduction FROM clean_sales),
line_features2 AS (
  SELECT *, {_rnd("price_reduction / nullif(OriginalListPrice, 0) * 100", 2)} AS price_reduction_pct
  FROM line_features)
{_feature("line_features2", "price_per_sqft", 2)}
UNION ALL {_feature("line_features2", "list_to_close_ratio", 4)}
UNION ALL {_feature("line_features2", "price_reduction", 2)}
UNION ALL {_feature("line_features2", "price_reduction_pct", 2)}
UNION ALL {_feature("enriched_sold", "close_to_original_list_ratio", 4)}
UNION ALL {_feature("enriched_sold", "listing_to_contract_days", 2)}
UNION ALL {_feature("enriched_sold", "contract_to_close_days", 2)}"""


def _coverage(table: str, enrichment: str, source: str, matched: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{enrichment}' AS enrichment, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {matched}) AS BIGINT) AS matched, "
            f"CAST(count(*) FILTER (WHERE NOT ({matched})) AS BIGINT) AS unmatched FROM {source}")


JOIN_COVERAGE = f"""WITH {_BOTH_CHAIN}
{_coverage("sold", "rate", "sales_rated", "rate_30yr_fixed IS NOT NULL")}
UNION ALL {_coverage("listings", "rate", "listings_rated", "rate_30yr_fixed IS NOT NULL")}
UNION ALL {_coverage("sold", "coordinates", "clean_sales", "Latitude IS NOT NULL AND Longitude IS NOT NULL")}
UNION ALL {_coverage("listings", "coordinates", "clean_listings", "Latitude IS NOT NULL AND Longitude IS NOT NULL")}
UNION ALL {_coverage("sold", "district", "enriched_sold", "DistrictName IS NOT NULL")}
UNION ALL {_coverage("listings", "district", "enriched_listings", "DistrictName IS NOT NULL")}"""

_OUTLIER_FIELDS = ["ClosePrice", "LivingArea", "DaysOnMarket", "price_per_sqft", "list_to_close_ratio"]
_ANY_OUTLIER = " OR ".join(f"{f}_outlier_flag" for f in _OUTLIER_FIELDS)

IQR_OUTLIER_FLAGS = f"""WITH {_SOLD_CHAIN}, {_FENCES}
SELECT source_file, line_no, DistrictName, {", ".join(f"{f}_outlier_flag" for f in _OUTLIER_FIELDS)},
       {_ANY_OUTLIER} AS any_outlier_flag FROM flagged"""

OUTLIER_DETECTION = f"""WITH {_SOLD_CHAIN}, {_FENCES}
SELECT source_file, line_no, DistrictName, {_ANY_OUTLIER} AS any_outlier_flag FROM flagged"""

OUTLIER_IMPACT = f"""WITH {_SOLD_CHAIN}, {_FENCES}
{" UNION ALL ".join(
    f"SELECT '{f}' AS field, CAST(count(*) AS BIGINT) AS rows_before, "
    f"CAST(count(*) FILTER (WHERE NOT ({_ANY_OUTLIER})) AS BIGINT) AS rows_after, "
    f"CAST(median({f}) AS DOUBLE) AS median_before, "
    f"CAST(median({f}) FILTER (WHERE NOT ({_ANY_OUTLIER})) AS DOUBLE) AS median_after, "
    f"CAST(median({f}) FILTER (WHERE NOT ({_ANY_OUTLIER})) AS DOUBLE) - CAST(median({f}) AS DOUBLE) AS change "
    f"FROM flagged" for f in _OUTLIER_FIELDS)}"""

SOLD_FEATURES = f"""WITH {_SELECTED_SALES}, {_RATES}, {_CLEAN_SALES},
f AS (SELECT *, {_rnd("OriginalListPrice - ListPrice", 2)} AS price_reduction FROM clean_sales)
SELECT source_file, line_no, CAST(year(CloseDate) AS INTEGER) AS close_year,
       CAST(month(CloseDate) AS INTEGER) AS close_month, CAST(quarter(CloseDate) AS INTEGER) AS close_quarter,
       CAST(year(ListingContractDate) AS INTEGER) AS list_year,
       CAST(month(ListingContractDate) AS INTEGER) AS list_month, price_reduction,
       {_rnd("price_reduction / nullif(OriginalListPrice, 0) * 100", 2)} AS price_reduction_pct,
       CAST(listing_to_contract_days AS INTEGER) AS listing_to_contract_days,
       CAST(contract_to_close_days AS INTEGER) AS contract_to_close_days, dom_bucket
FROM f"""

CLEAN_AND_ENGINEER = f"""SELECT source_file, line_no, close_year, close_month, close_quarter, price_reduction,
       price_reduction_pct, dom_bucket FROM ({SOLD_FEATURES})"""

COMBINE_MONTHLY_EXTRACTS = f"""WITH {_SELECTED_SALES}
SELECT source_file, line_no, ListingKey, PropertyType FROM sel_sales
WHERE source_file IN (SELECT file_name FROM extract_files
                      WHERE starts_with(file_name, 'SoldExtract') AND ends_with(file_name, '.csv'))"""

COMBINE_ALL_EXTRACTS = """
SELECT source_file, line_no, ListingKey, PropertyType FROM sold_records
WHERE PropertyType = 'Residential'
  AND source_file IN (SELECT file_name FROM extract_files
                      WHERE starts_with(file_name, 'SoldExtract') AND ends_with(file_name, '.csv'))"""

ENRICH_WITH_RATES = ATTACH_RATES

ATTACH_SCHOOL_DISTRICTS = ATTACH_DISTRICT

_DETAIL = ("year_month, CloseDate, ClosePrice, ListPrice, OriginalListPrice, LivingArea, DaysOnMarket, "
           "price_per_sqft, close_to_original_list_ratio, {people}, City, CountyOrParish, PostalCode, "
           "PropertySubType, BedroomsTotal, BathroomsTotalInteger, DistrictName")

AGENT_DETAIL = f"""WITH {_SOLD_CHAIN}, {_FENCES}
SELECT {_DETAIL.format(people="ListAgentFullName, ListAgentEmail, ListOfficeName")} FROM sold_iqr"""

OFFICE_DETAIL = f"""WITH {_SOLD_CHAIN}, {_FENCES}
SELECT {_DETAIL.format(people="ListOfficeName, ListAgentFullName")} FROM sold_iqr"""

FEATURE_SAMPLE = f"""WITH {_SOLD_CHAIN}
SELECT ListingContractDate, PurchaseContractDate, CloseDate,
       CAST(listing_to_contract_days AS INTEGER) AS listing_to_contract_days,
       CAST(contract_to_close_days AS INTEGER) AS contract_to_close_days,
       coalesce(ListingContractDate > CloseDate, false) OR coalesce(PurchaseContractDate > CloseDate, false)
         AS negative_timeline_flag
FROM enriched_sold WHERE listing_to_contract_days IS NOT NULL
ORDER BY (Latitude IS NULL OR Longitude IS NULL), source_file, line_no LIMIT 5"""

EXPORT_FLAGGED_SOLD = f"""WITH {_SOLD_CHAIN}
SELECT source_file, line_no, DistrictName, strftime(CloseDate, '%Y-%m-%d') AS CloseDate,
       strftime(ListingContractDate, '%Y-%m-%d') AS ListingContractDate,
       strftime(PurchaseContractDate, '%Y-%m-%d') AS PurchaseContractDate,
       strftime(ContractStatusChangeDate, '%Y-%m-%d') AS ContractStatusChangeDate,
       coalesce(ListingContractDate > CloseDate, false) OR coalesce(PurchaseContractDate > CloseDate, false)
         AS negative_timeline_flag
FROM enriched_sold"""

BOUNDARIES_TO_WGS84 = """
SELECT feature_id, 'EPSG:4326' AS crs, coordinates FROM district_boundaries WHERE crs = 'EPSG:4326'"""


def _counts(tables: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"
                              for n, sql in tables)


FLAG_AND_SEGMENT = _counts([
    ("segment_by_county", SEGMENT_BY_COUNTY), ("segment_by_subtype", SEGMENT_BY_SUBTYPE),
    ("segment_by_list_office", SEGMENT_BY_LIST_OFFICE), ("segment_by_mls_area", SEGMENT_BY_MLS_AREA),
    ("segment_by_buyer_office", SEGMENT_BY_BUYER_OFFICE)])

MARKET_ANALYSIS = _counts([
    ("monthly_price_vs_rate", MONTHLY_PRICE_VS_RATE), ("monthly_dom_trends", MONTHLY_DOM_TRENDS),
    ("monthly_inventory_vs_sales", MONTHLY_INVENTORY_VS_SALES), ("monthly_absorption_rate", MONTHLY_ABSORPTION_RATE),
    ("price_by_county", PRICE_BY_COUNTY), ("price_by_school_district", PRICE_BY_SCHOOL_DISTRICT),
    ("dom_distribution_by_county", DOM_DISTRIBUTION_BY_COUNTY), ("price_per_sqft_monthly", PRICE_PER_SQFT_MONTHLY),
    ("list_to_close_ratio_monthly", LIST_TO_CLOSE_RATIO_MONTHLY), ("top_cities_by_sales", TOP_CITIES_BY_SALES)])

MARKET_TRENDS_COMBINED_COUNT_SOURCE = f"""WITH {_BOTH_CHAIN}, {_FENCES},
t AS (SELECT year_month FROM sold_iqr GROUP BY 1), l AS (SELECT year_month FROM enriched_listings GROUP BY 1)
SELECT coalesce(t.year_month, l.year_month) AS year_month FROM t FULL OUTER JOIN l ON t.year_month = l.year_month"""

DASHBOARD_TABLES = _counts([
    ("monthly_market_trends", MONTHLY_MARKET_TRENDS), ("monthly_new_listings", MONTHLY_NEW_LISTINGS),
    ("market_trends_combined", MARKET_TRENDS_COMBINED_COUNT_SOURCE),
    ("top_listing_agents", TOP_LISTING_AGENTS), ("top_listing_offices", TOP_LISTING_OFFICES),
    ("zipcode_median_price", ZIPCODE_MEDIAN_PRICE), ("zipcode_homes_sold", ZIPCODE_HOMES_SOLD),
    ("agent_detail", AGENT_DETAIL), ("office_detail", OFFICE_DETAIL)])

REFRESH_ALL_REPORTS = f"{FLAG_AND_SEGMENT} UNION ALL {MARKET_ANALYSIS} UNION ALL {DASHBOARD_TABLES}"

LATEST_LISTING_STATE = f"""WITH {_SELECTED_LISTINGS},
latest AS (
  SELECT ListingKey,
         arg_max({{'source_file': source_file, 'ts': ModificationTimestamp, 'status': StandardStatus,
                  'listed': ListingContractDate, 'price': ListPrice, 'original': OriginalListPrice,
                  'dom': DaysOnMarket}},
                 (ModificationTimestamp, source_file, coalesce(StandardStatus, ''), coalesce(ListPrice, -1e308),
                  coalesce(OriginalListPrice, -1e308), coalesce(DaysOnMarket, -1e308),
                  coalesce(ListingContractDate, DATE '0001-01-01'))) AS s,
         CAST(count(*) AS BIGINT) AS extract_lines
  FROM sel_listings WHERE ListingKey IS NOT NULL GROUP BY ListingKey)
SELECT ListingKey, s.source_file, s.ts AS ModificationTimestamp, s.status AS StandardStatus,
       s.listed AS ListingContractDate, s.price AS ListPrice, s.original AS OriginalListPrice,
       s.dom AS DaysOnMarket, extract_lines FROM latest"""

PRICE_CUT_TRENDS = f"""WITH {_SELECTED_SALES}, {_SELECTED_LISTINGS}, {_RATES}, {_CLEAN_SALES}, {_CLEAN_LISTINGS},
c AS (SELECT year_month, price_reduction,
             {_rnd("price_reduction / nullif(OriginalListPrice, 0) * 100", 2)} AS pct FROM clean_listings)
SELECT year_month, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(*) FILTER (WHERE price_reduction > 0) AS BIGINT) AS reduced,
       {_rnd("count(*) FILTER (WHERE price_reduction > 0) / count(*) * 100", 2)} AS reduced_percent,
       {_rnd("median(pct) FILTER (WHERE price_reduction > 0)", 2)} AS median_reduction_pct
FROM c GROUP BY year_month ORDER BY year_month"""

ACTIVE_INVENTORY_MONTHLY = f"""WITH {_SELECTED_SALES}, {_SELECTED_LISTINGS}, {_RATES}, {_CLEAN_SALES},
reported AS (
  SELECT ListingKey, regexp_replace(regexp_extract(source_file, '(\\d{{6}})', 1), '^(\\d{{4}})(\\d{{2}})$', '\\1-\\2') AS m,
         last(StandardStatus ORDER BY ModificationTimestamp, source_file, StandardStatus) AS status
  FROM sel_listings WHERE ListingKey IS NOT NULL AND regexp_matches(source_file, '\\d{{6}}') GROUP BY 1, 2),
sold AS (SELECT ListingKey, strftime(min(CloseDate), '%Y-%m') AS sold_month FROM sel_sales WHERE ListingKey IS NOT NULL GROUP BY 1),
sal AS (SELECT year_month, count(*) AS n FROM clean_sales WHERE year_month <> 'NaT' GROUP BY 1),
months AS (SELECT m AS year_month FROM reported UNION SELECT year_month FROM sal),
act AS (
  SELECT x.year_month, count(*) AS n
  FROM months x JOIN reported r ON r.m <= x.year_month LEFT JOIN sold s ON s.ListingKey = r.ListingKey
  WHERE r.status = 'Active' AND (s.sold_month IS NULL OR s.sold_month > x.year_month)
    AND NOT EXISTS (SELECT 1 FROM reported later WHERE later.ListingKey = r.ListingKey AND later.m > r.m AND later.m <= x.year_month)
  GROUP BY 1)
SELECT x.year_month, CAST(coalesce(a.n, 0) AS BIGINT) AS active_listings, CAST(coalesce(s.n, 0) AS BIGINT) AS closed_sales,
       {_rnd("coalesce(s.n, 0) / nullif(coalesce(a.n, 0), 0)", 4)} AS absorption_rate
FROM months x LEFT JOIN act a ON a.year_month = x.year_month LEFT JOIN sal s ON s.year_month = x.year_month"""
