"""Fixed vocabularies of the warehouse: dataset kinds, category codes, API
services, count-matrix columns and the recommender's features.

These values define the results, so they are stated here once, in one place.
"""

from __future__ import annotations

# Category code of every facility dataset, and of the noise statistic.
CATE_CODES = {
    "BIKE": "A111", "SUBWAY": "A112", "BUS": "A113",
    "SAFE_DELIVERY": "B111", "FIRE_STA": "B112", "POLICE": "B113", "CCTV": "B114",
    "DEPARTMENT_STORE": "C111", "CAFE": "C112", "CON_STORE": "C113", "RETAIL": "C114",
    "HOSPITAL": "D111", "PHARMACY": "D112",
    "NOISE_VIBRATION": "E111",
    "ANIMAL_HSPT": "F111", "CAR_SHARING": "F121", "GOLF": "F122",
    "SPORT_FACILITY": "F123", "LEISURE": "F124", "GYM": "F125",
    "ACADEMY": "G111", "ELEMENTARY": "G112", "MIDDLE": "G113", "HIGH_SCHOOL": "G114",
    "KINDERGARTEN": "G121", "CHILD_MED": "G122", "KIDS_CAFE": "G131",
    "MCDONALDS": "H111", "STARBUCKS": "H112", "VEGAN": "H113",
    "PARK": "I111", "COLIVING": "J111",
}

# Open-data API service name of each dataset published through the API.
API_SERVICES = {
    "bikeStationMaster": "BIKE",
    "busStopLocationXyInfo": "BUS",
    "safeOpenBox": "SAFE_DELIVERY",
    "TbPharmacyOperateInfo": "PHARMACY",
    "LOCALDATA_020301": "ANIMAL_HSPT",
    "NanumcarSpotList": "CAR_SHARING",
    "LOCALDATA_103101": "GOLF",
    "LOCALDATA_104201": "GYM",
    "neisAcademyInfo": "ACADEMY",
    "ChildCareInfo": "KINDERGARTEN",
    "TnFcltySttusInfo10074": "CHILD_MED",
    "LOCALDATA_030708": "KIDS_CAFE",
    "CrtfcUpsoInfo": "VEGAN",
}
SERVICE_OF_KIND = {kind: service for service, kind in API_SERVICES.items()}

# Count-matrix column prefix of each counted facility kind, in matrix order
# (co-living is not counted; the noise column is added after these).
COUNT_COLUMNS = [
    ("bike", "BIKE"), ("subway", "SUBWAY"), ("bus", "BUS"),
    ("safe_dlvr", "SAFE_DELIVERY"), ("fire", "FIRE_STA"), ("police", "POLICE"),
    ("cctv", "CCTV"), ("dptm", "DEPARTMENT_STORE"), ("cafe", "CAFE"),
    ("con", "CON_STORE"), ("retail", "RETAIL"), ("hospital", "HOSPITAL"),
    ("pharm", "PHARMACY"), ("ani_hspt", "ANIMAL_HSPT"), ("car_shr", "CAR_SHARING"),
    ("golf", "GOLF"), ("sport", "SPORT_FACILITY"), ("leisure", "LEISURE"),
    ("gym", "GYM"), ("academy", "ACADEMY"), ("ele_sch", "ELEMENTARY"),
    ("mid_sch", "MIDDLE"), ("high_sch", "HIGH_SCHOOL"), ("kinder", "KINDERGARTEN"),
    ("child_med", "CHILD_MED"), ("kids", "KIDS_CAFE"), ("mc", "MCDONALDS"),
    ("starbucks", "STARBUCKS"), ("vegan", "VEGAN"), ("park", "PARK"),
]
FACILITY_MEASURES = [f"{prefix}_num" for prefix, _ in COUNT_COLUMNS]
MATRIX_MEASURES = FACILITY_MEASURES + ["noise_vibration_num"]

# Composite indices shown to users: weights of the counts folded into each.
COMPOSITES = {
    "transportation": {"subway_num": 1.0, "bus_num": 0.93, "bike_num": 0.06},
    "safety": {"police_num": 1.0, "cctv_num": 1.0, "fire_num": 1.0},
    "medical": {"hospital_num": 0.94, "pharm_num": 1.0},
    "facilities": {"dptm_num": 0.04, "con_num": 0.44, "cafe_num": 0.25, "retail_num": 0.27},
    "education": {"mid_sch_num": 0.07, "high_sch_num": 0.03, "academy_num": 0.7, "ele_sch_num": 0.9},
    "parenting": {"child_med_num": 1.0, "kinder_num": 1.0},
}
SCORE_FEATURES = list(COMPOSITES)

# Single measures that pass through as features, with their source column.
SINGLE_FEATURES = {
    "mz_pop_cnt": "mz_pop_cnt", "coliving_num": "coliving_num", "vegan_cnt": "vegan_num",
    "kids_num": "kids_num", "park_num": "park_num", "starbucks_num": "starbucks_num",
    "mc_num": "mc_num", "noise_vibration_num": "noise_vibration_num",
    "safe_dlvr_num": "safe_dlvr_num", "leisure_num": "leisure_num", "gym_num": "gym_num",
    "golf_num": "golf_num", "car_shr_num": "car_shr_num", "ani_hspt_num": "ani_hspt_num",
}
FLAG_FEATURES = list(SINGLE_FEATURES)

# The recommender's 20 features in model order.
FEATURES = SCORE_FEATURES + FLAG_FEATURES

# Per-area treatments: capped at the 95th percentile then log1p, or capped only.
CAP_AND_LOG = ["transportation", "safety", "education", "coliving_num", "vegan_cnt",
               "starbucks_num", "mc_num", "noise_vibration_num"]
CAP_ONLY = ["medical", "facilities", "leisure_num", "golf_num"]
CAP_QUANTILE = 0.95

# Number of second-level clusters inside each first-level cluster 1..4.
LEVEL2_KS = [3, 3, 2, 1]
LEVEL1_K = 4

# Day names of the opening-hours columns, in order (mon..fri, sat, sun, holiday).
HOUR_DAYS = ["mon", "tue", "wed", "tur", "fri", "sat", "sun", "hol"]
WEEKDAYS = HOUR_DAYS[:5]
WEEKEND_DAYS = HOUR_DAYS[5:]

# Open-business status values used by the sources.
OPEN_LICENSED = "영업/정상"
OPEN_CHILDCARE = "정상"

# Facility columns of the raw facility table, in order.
FACILITY_COLUMNS = ["src_key", "kind", "std_day", "loaded_at", "name", "sub_type",
                    "add_old", "add_str", "status", "gu", "dong", "dong_code",
                    "lat", "lon", "hours"]

# Output schema shared by all facility ingest jobs.
FACILITY_OUT = ["kind", "cate_code", "std_day", "src_key", "name", "add_str",
                "lat", "lon", "loc_idx", "dong_code"]
FACILITY_SCHEMA = ("kind string, cate_code string, std_day date, src_key string, name string, add_str string, "
                   "lat double, lon double, loc_idx bigint, dong_code bigint")
COLIVING_SCHEMA = ("kind string, cate_code string, std_day date, src_key string, name string, gu string, dong string, "
                   "dong_code bigint, loc_idx bigint")
