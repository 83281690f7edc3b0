"""Facility ingest: one snapshot day of every facility dataset, located.

Each dataset follows one recipe for finding its neighbourhood:

* lot address given      -> tokens 2 and 3 name the district and neighbourhood
* geocoded               -> lot address for the neighbourhood, gazetteer for coordinates
* licensed businesses    -> as geocoded, from API rows, open businesses only
* academies              -> neighbourhood from the address detail, district from the source
* coordinates only       -> nearest gazetteer point within 200 m
* road address only      -> the gazetteer's lot address for the road address
* region lookup          -> district and neighbourhood of the gazetteer match
* opening hours          -> located by coordinates, with a stable facility code
* co-living              -> rows already carry district and neighbourhood code

Every job returns rows with the columns of ``catalog.FACILITY_OUT`` (co-living
adds its names), filtered to one ``std_day`` as early as possible so the
parquet scan prunes by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townscope.catalog import (API_SERVICES, CATE_CODES, FACILITY_OUT, HOUR_DAYS,
                               OPEN_CHILDCARE, OPEN_LICENSED, SERVICE_OF_KIND)
from townscope.functions.address import address_key, dong_from_detail, repair_district, token, whitespace_tokens
from townscope.functions.cleaning import coordinate, empty_to_null, is_blank, normalize_missing, valid_coordinate
from townscope.operators.gazetteer import lookup, nearest_point, region_of_match
from townscope.operators.keys import with_row_code
from townscope.operators.location import resolve_location, resolve_location_left
from townscope.sources.api import field
from townscope.sources.tables import Tables



def null_str() -> Column:
    return F.lit(None).cast("string")


def null_dbl() -> Column:
    return F.lit(None).cast("double")

RADIUS_M = 200.0


def cate_code(kind: Column | str = "kind") -> Column:
    """Category code of a dataset kind."""
    pairs = []
    for k, v in CATE_CODES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.col(kind) if isinstance(kind, str) else kind)


def kind_of_service() -> Column:
    pairs = []
    for k, v in API_SERVICES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.col("service"))


def day_lit(day) -> Column:
    return F.lit(str(day)).cast("date")


def facility_source(t: Tables, kinds: list[str], day) -> DataFrame:
    """Raw facility rows of some kinds on one day (or days), exact duplicate rows once."""
    return t.facility_rows_for_day(day).where(F.col("kind").isin(kinds))


def api_source(t: Tables, kinds: list[str], day) -> DataFrame:
    """Flattened API rows of the services publishing some kinds, on one day."""
    services = [SERVICE_OF_KIND[k] for k in kinds]
    rows = t.api_rows_for_day(day).where(F.col("service").isin(services))
    return rows.withColumn("kind", kind_of_service())


def finish(df: DataFrame) -> DataFrame:
    """Project to the shared facility-row schema, with typed columns."""
    return df.select(
        F.col("kind").cast("string"), cate_code().alias("cate_code"),
        F.col("std_day").cast("date"), F.col("src_key").cast("string"),
        F.col("name").cast("string"), F.col("add_str").cast("string"),
        F.col("lat").cast("double"), F.col("lon").cast("double"),
        F.col("loc_idx").cast("bigint"), F.col("dong_code").cast("bigint"))


def _coords_from_gazetteer(df: DataFrame, t: Tables, address: str) -> DataFrame:
    """Coordinates of the smallest-id gazetteer row whose road address is the
    address key; a miss keeps the row with null coordinates."""
    keyed = df.withColumn("_key", address_key(address))
    return (lookup(keyed, "_key", t.gazetteer, "left")
            .withColumn("lat", F.col("m_lat")).withColumn("lon", F.col("m_lon")))


def _lot_tokens(df: DataFrame, address: str) -> DataFrame:
    toks = whitespace_tokens(address)
    return df.withColumn("_gu", F.get(toks, 1)).withColumn("_dong", F.get(toks, 2))


# --- lot address given -------------------------------------------------------

def lot_address_facilities(t: Tables, day) -> DataFrame:
    """Subway stations, schools (lot address and coordinates in the file) and
    car-sharing spots (API); the neighbourhood is read from the lot address."""
    fac = (facility_source(t, ["SUBWAY", "ELEMENTARY", "MIDDLE", "HIGH_SCHOOL"], day)
           .select("kind", "std_day", "src_key", "name", "add_str", F.col("add_old").alias("_addr"),
                   coordinate(F.col("lat")).alias("lat"), coordinate(F.col("lon")).alias("lon")))
    car = (api_source(t, ["CAR_SHARING"], day)
           .where(~is_blank(field("ADRES")) & ~is_blank(field("LA")) & ~is_blank(field("LO")))
           .select("kind", "std_day", field("POSITN_CD").alias("src_key"),
                   field("POSITN_NM").alias("name"), null_str().alias("add_str"),
                   field("ADRES").alias("_addr"),
                   coordinate(field("LA")).alias("lat"), coordinate(field("LO")).alias("lon")))
    rows = _lot_tokens(fac.unionByName(car), "_addr")
    return finish(resolve_location(rows, t.dongs, "_gu", "_dong"))


# --- lot address for the neighbourhood, gazetteer for coordinates -------------

STRICT_ADDRESS_KINDS = ["CAFE", "CON_STORE", "STARBUCKS"]


def geocoded_facilities(t: Tables, day) -> DataFrame:
    """Shops: neighbourhood from the lot address, coordinates from the gazetteer."""
    fac = facility_source(t, ["DEPARTMENT_STORE", "CAFE", "CON_STORE", "MCDONALDS", "STARBUCKS"], day)
    faulty = (is_blank("add_old") | is_blank("add_str")
              | F.coalesce(F.col("add_old").contains("?"), F.lit(False))
              | F.coalesce(F.col("add_str").contains("?"), F.lit(False)))
    fac = (fac.where(~(F.col("kind").isin(STRICT_ADDRESS_KINDS) & faulty))
           .select("kind", "std_day", "src_key", "name", "add_str", "add_old"))
    located = resolve_location(_lot_tokens(fac, "add_old"), t.dongs, "_gu", "_dong")
    return finish(_coords_from_gazetteer(located, t, "add_str"))


def licensed_businesses(t: Tables, day) -> DataFrame:
    """Vets, golf ranges, gyms and kids' cafes from the API, open businesses only."""
    rows = (api_source(t, ["ANIMAL_HSPT", "GOLF", "GYM", "KIDS_CAFE"], day)
            .where((field("TRDSTATENM") == OPEN_LICENSED) & ~is_blank(field("BPLCNM"))
                   & ~is_blank(field("RDNWHLADDR")) & ~is_blank(field("SITEWHLADDR")))
            .select("kind", "std_day", field("MGTNO").alias("src_key"), field("BPLCNM").alias("name"),
                    field("RDNWHLADDR").alias("add_str"), field("SITEWHLADDR").alias("_lot")))
    located = resolve_location(_lot_tokens(rows, "_lot"), t.dongs, "_gu", "_dong")
    return finish(_coords_from_gazetteer(located, t, "add_str"))


def academies(t: Tables, day) -> DataFrame:
    """Private academies: district from the source, neighbourhood from the
    parenthesised address detail, coordinates from the gazetteer."""
    rows = (api_source(t, ["ACADEMY"], day)
            .select("kind", "std_day", field("ACA_ASNUM").alias("src_key"), field("ACA_NM").alias("name"),
                    field("FA_RDNMA").alias("add_str"), field("ADMST_ZONE_NM").alias("_gu"),
                    dong_from_detail(field("FA_RDNDA")).alias("_dong"))
            .where(F.col("_dong").isNotNull()))
    located = resolve_location(rows, t.dongs, "_gu", "_dong")
    return finish(_coords_from_gazetteer(located, t, "add_str"))


# --- coordinates only ----------------------------------------------------------

def coordinate_sources(t: Tables, day) -> DataFrame:
    """Source rows of the kinds located only by coordinates (lat, lon parsed,
    not yet validated): fire stations, CCTV, sports facilities, bus stops,
    parcel lockers and children's clinics."""
    fac = (facility_source(t, ["FIRE_STA", "CCTV", "SPORT_FACILITY"], day)
           .select("kind", "std_day", "src_key",
                   F.when(F.col("kind") != "CCTV", F.col("name")).alias("name"),
                   "add_str", "lat", "lon"))
    api = api_source(t, ["BUS", "SAFE_DELIVERY", "CHILD_MED"], day)
    is_bus, is_safe = F.col("kind") == "BUS", F.col("kind") == "SAFE_DELIVERY"
    pick = lambda bus, safe, child: (F.when(is_bus, bus).when(is_safe, safe).otherwise(child))
    api = api.select(
        "kind", "std_day",
        pick(field("STOP_NO"), null_str(), null_str()).alias("src_key"),
        pick(field("STOP_NM"), field("ANSIMINM"), field("CLTUR_EVENT_ETC_NM")).alias("name"),
        pick(null_str(), null_str(), field("BASS_ADRES")).alias("add_str"),
        pick(field("YCODE"), field("WGSXPT"), field("Y_CRDNT_VALUE")).try_cast("double").alias("lat"),
        pick(field("XCODE"), field("WGSYPT"), field("X_CRDNT_VALUE")).try_cast("double").alias("lon"))
    return fac.unionByName(api)


def locate_by_coordinates(src: DataFrame, t: Tables, radius_m: float = RADIUS_M) -> DataFrame:
    """Attach the nearest gazetteer point and neighbourhood to each source row.

    Adds ``gazetteer_id``, ``loc_idx``, ``dong_code`` and ``reason``: null for a
    located row, else the first of 'bad_coordinates', 'no_point', 'unknown_dong'.
    One output row per input row.
    """
    valid = valid_coordinate("lat") & valid_coordinate("lon")
    near = nearest_point(src.where(valid).select("lat", "lon"), t.gazetteer, radius_m)
    near = near.select("lat", "lon", "gazetteer_id", F.col("gu").alias("_gu"), F.col("dong").alias("_dong"))
    joined = src.withColumn("_valid", valid).join(near, ["lat", "lon"], "left")
    joined = joined.withColumn("gazetteer_id", F.when(F.col("_valid"), F.col("gazetteer_id")))
    located = resolve_location_left(joined, t.dongs, "_gu", "_dong")
    reason = (F.when(~F.col("_valid"), F.lit("bad_coordinates"))
              .when(F.col("gazetteer_id").isNull(), F.lit("no_point"))
              .when(F.col("loc_idx").isNull(), F.lit("unknown_dong")))
    return located.withColumn("reason", reason).drop("_valid", "_gu", "_dong")


def coordinate_facilities_with_reasons(t: Tables, day) -> DataFrame:
    return locate_by_coordinates(coordinate_sources(t, day), t)


def coordinate_facilities(t: Tables, day) -> DataFrame:
    """Kinds located only by coordinates, kept where a neighbourhood was found."""
    return finish(coordinate_facilities_with_reasons(t, day).where(F.col("reason").isNull()))


def unresolved_rows(t: Tables, day) -> DataFrame:
    """Every coordinate-located source row with its reject reason (null = kept)."""
    return (coordinate_facilities_with_reasons(t, day)
            .select("kind", F.col("std_day").cast("date"), "src_key", "name",
                    F.col("lat").cast("double"), F.col("lon").cast("double"), "reason"))


# --- road address only ---------------------------------------------------------

def road_address_sources(t: Tables, day) -> DataFrame:
    leisure = (facility_source(t, ["LEISURE"], day)
               .select("kind", "std_day", "src_key", "name", F.col("add_str").alias("_addr"),
                       null_dbl().alias("_lat"), null_dbl().alias("_lon")))
    api = api_source(t, ["BIKE", "KINDERGARTEN", "VEGAN"], day)
    api = api.where((F.col("kind") != "KINDERGARTEN") | (field("CRSTATUSNAME") == OPEN_CHILDCARE))
    k = F.col("kind")
    pick = lambda bike, kinder, vegan: F.when(k == "BIKE", bike).when(k == "KINDERGARTEN", kinder).otherwise(vegan)
    vegan_addr = repair_district(field("RDN_CODE_NM"), field("CGG_CODE"), field("CGG_CODE_NM"))
    api = api.select(
        "kind", "std_day",
        pick(field("RENT_ID"), field("STCODE"), field("CRTFC_UPSO_MGT_SNO")).alias("src_key"),
        pick(null_str(), field("CRNAME"), field("UPSO_NM")).alias("name"),
        pick(field("STATN_ADDR1"), field("CRADDR"), vegan_addr).alias("_addr"),
        pick(coordinate(field("STATN_LAT")), null_dbl(), coordinate(field("Y_DNTS"))).alias("_lat"),
        pick(coordinate(field("STATN_LNT")), null_dbl(), coordinate(field("X_CNTS"))).alias("_lon"))
    return leisure.unionByName(api)


def road_address_with_reasons(t: Tables, day) -> DataFrame:
    """Road-address kinds joined to the lot record of their address; ``reason``
    is 'no_lot_address' or 'unknown_dong' for rows that are dropped."""
    src = road_address_sources(t, day).withColumn("_key", address_key("_addr"))
    matched = lookup(src, "_key", t.gazetteer, "left", require_lot=True)
    toks = whitespace_tokens("m_lot_address")
    matched = matched.withColumn("_gu", F.get(toks, 1)).withColumn("_dong", F.get(toks, 2))
    located = resolve_location_left(matched, t.dongs, "_gu", "_dong")
    given = F.col("kind").isin("BIKE", "VEGAN")
    return (located
            .withColumn("lat", F.when(given, F.col("_lat")).otherwise(F.col("m_lat")))
            .withColumn("lon", F.when(given, F.col("_lon")).otherwise(F.col("m_lon")))
            .withColumn("add_str", F.col("_addr"))
            .withColumn("reason", F.when(F.col("m_id").isNull(), F.lit("no_lot_address"))
                        .when(F.col("loc_idx").isNull(), F.lit("unknown_dong"))))


def road_address_facilities(t: Tables, day) -> DataFrame:
    """Bike stations, leisure venues, kindergartens and vegan restaurants."""
    return finish(road_address_with_reasons(t, day).where(F.col("reason").isNull()))


# --- district and neighbourhood looked up from the road address ----------------

def region_lookup_facilities(t: Tables, day) -> DataFrame:
    """Police, retail (open only) and parks: district, neighbourhood and
    coordinates of the gazetteer match; retail falls back to its lot address."""
    fac = normalize_missing(facility_source(t, ["POLICE", "RETAIL", "PARK"], day).drop("hours"))
    fac = fac.where((F.col("kind") != "RETAIL") | (F.col("status") == OPEN_LICENSED))
    matched = lookup(fac.withColumn("_key", address_key("add_str")), "_key", t.gazetteer, "left")
    gu, dong, _ = region_of_match("m_")
    fallback = (F.col("kind") == "RETAIL") & F.col("m_id").isNull()
    toks = whitespace_tokens("add_old")
    matched = (matched.withColumn("_gu", F.when(fallback, F.get(toks, 1)).otherwise(gu))
               .withColumn("_dong", F.when(fallback, F.get(toks, 2)).otherwise(dong))
               .drop("lat", "lon", "dong_code", "gu", "dong")
               .withColumn("lat", F.col("m_lat")).withColumn("lon", F.col("m_lon")))
    return finish(resolve_location(matched, t.dongs, "_gu", "_dong"))


# --- opening hours -------------------------------------------------------------

HOUR_COLUMNS = [f"{edge}_{d}" for d in HOUR_DAYS for edge in ("start", "end")]


def hours_sources(t: Tables, day) -> DataFrame:
    hosp = facility_source(t, ["HOSPITAL"], day)
    hosp = hosp.select("kind", "std_day", "src_key", "name", "sub_type", "add_str", "lat", "lon",
                       *[empty_to_null(F.col("hours").getField(c)).alias(c) for c in HOUR_COLUMNS])
    pharm = api_source(t, ["PHARMACY"], day).where(
        ~is_blank(field("DUTYNAME")) & ~is_blank(field("WGS84LAT")) & ~is_blank(field("WGS84LON")))
    hours = []
    for n, d in enumerate(HOUR_DAYS, start=1):
        hours.append(empty_to_null(field(f"DUTYTIME{n}S")).alias(f"start_{d}"))
        hours.append(empty_to_null(field(f"DUTYTIME{n}C")).alias(f"end_{d}"))
    pharm = pharm.select("kind", "std_day", field("HPID").alias("src_key"), field("DUTYNAME").alias("name"),
                         null_str().alias("sub_type"), field("DUTYADDR").alias("add_str"),
                         field("WGS84LAT").try_cast("double").alias("lat"),
                         field("WGS84LON").try_cast("double").alias("lon"), *hours)
    return hosp.unionByName(pharm.select(*hosp.columns))


def hours_facilities_wide(t: Tables, day) -> DataFrame:
    """Hospitals and pharmacies with their facility code, location and hours."""
    coded = with_row_code(hours_sources(t, day), "facility_code")
    return locate_by_coordinates(coded, t).where(F.col("reason").isNull())


HOURS_CORE = ["kind", "cate_code", "std_day", "facility_code", "src_key", "name", "sub_type",
              "add_str", "lat", "lon", "loc_idx", "dong_code"]


def hours_core(wide: DataFrame) -> DataFrame:
    return wide.withColumn("cate_code", cate_code()).select(*HOURS_CORE)


def hours_weekday(wide: DataFrame) -> DataFrame:
    return wide.select("facility_code", "std_day",
                       *[f"{e}_{d}" for d in HOUR_DAYS[:5] for e in ("start", "end")])


def hours_weekend(wide: DataFrame) -> DataFrame:
    return wide.select("facility_code", "std_day",
                       *[f"{e}_{d}" for d in HOUR_DAYS[5:] for e in ("start", "end")])


# --- co-living -----------------------------------------------------------------

def coliving(t: Tables, day) -> DataFrame:
    """Shared housing rows, kept where (gu, dong_code) names a neighbourhood."""
    fac = facility_source(t, ["COLIVING"], day).select("kind", "std_day", "src_key", "name", "gu",
                                                       "dong_code")
    dim = t.dongs.select(F.col("gu").alias("_gu"), F.col("dong_code").alias("_code"), "dong", "loc_idx")
    kept = fac.join(dim, (F.col("gu") == F.col("_gu")) & (F.col("dong_code") == F.col("_code")))
    return kept.select("kind", cate_code().alias("cate_code"), F.col("std_day").cast("date"),
                       "src_key", "name", "gu", "dong", F.col("dong_code").cast("bigint"),
                       F.col("loc_idx").cast("bigint"))


HOURS_KINDS = ["HOSPITAL", "PHARMACY"]
COORD_COLUMNS = ["kind", "std_day", "src_key", "name", "add_str", "lat", "lon"]


def located_by_coordinates(t: Tables, day, coded: bool = True) -> DataFrame:
    """Coordinate-only kinds and hospitals/pharmacies located together, in one
    nearest-point join; with ``coded`` the hours kinds carry their facility
    code, sub-type and opening hours (null for the other kinds)."""
    coord = coordinate_sources(t, day)
    if not coded:
        src = coord.unionByName(hours_sources(t, day).select(*COORD_COLUMNS))
        return locate_by_coordinates(src, t)
    hours = with_row_code(hours_sources(t, day), "facility_code")
    extra = ["sub_type", "facility_code"] + HOUR_COLUMNS
    coord = coord.select(*COORD_COLUMNS, *[null_str().alias(c) for c in extra])
    return locate_by_coordinates(coord.unionByName(hours.select(*COORD_COLUMNS, *extra)), t)


def facility_rows(t: Tables, day, located: DataFrame | None = None) -> DataFrame:
    """All located facility rows of one day (or days), every dataset, in the
    shared schema.

    ``located`` may supply the output of ``located_by_coordinates``; without
    it, coordinate-only and hours kinds are located together here (their
    facility codes are not needed for counting).
    """
    if located is None:
        located = located_by_coordinates(t, day, coded=False)
    by_coordinates = [finish(located.where(F.col("reason").isNull()))]
    parts = [
        lot_address_facilities(t, day), geocoded_facilities(t, day), licensed_businesses(t, day),
        academies(t, day), *by_coordinates, road_address_facilities(t, day),
        region_lookup_facilities(t, day),
        finish(coliving(t, day).withColumn("add_str", null_str())
               .withColumn("lat", null_dbl()).withColumn("lon", null_dbl())),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*FACILITY_OUT)
