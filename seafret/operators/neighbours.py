"""Comparison of evening labels between nearby stations."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asin,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    unix_date,
    when,
    xxhash64,
)

from seafret.functions.numbers import floor_div
from seafret.schemas import LABEL
from seafret.session import checkpointed

EARTH_RADIUS_KM = 6371.0

# Grid cells with more stations than this are sharded across tasks to limit skew.
STATIONS_PER_SHARD = 500

_AXES = ("x", "y", "z")
_DAYS_PER_WORD = 64


def compute_label_agreement(
    evenings: DataFrame, stations: DataFrame, max_km: float
) -> DataFrame:
    """Count matching evening labels for each pair of stations within ``max_km`` of each other.

    Each station's labels are packed into bitmasks, 64 days per word, so each pair is compared
    within a single row instead of shuffling one row per date.
    """
    valid_stations = stations.filter(
        (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    )
    positions = valid_stations.select("station_id", "latitude", "longitude")
    sites = positions.join(_build_label_bitmasks(evenings), "station_id")

    def count_days(combine_masks) -> Column:
        bit_counts = map_zip_with(
            "a.masks", "b.masks", lambda _, a, b: bit_count(combine_masks(a, b))
        )
        zero = lit(0).cast("bigint")
        return aggregate(
            map_values(bit_counts), zero, lambda acc, n: acc + coalesce(n, zero)
        )

    def intersect_masks(field: str):
        return lambda a, b: a[field].bitwiseAND(b[field])

    def build_agreement_mask(a: Column, b: Column) -> Column:
        return intersect_masks("labelled")(a, b).bitwiseAND(
            bitwise_not(a["foggy"].bitwiseXOR(b["foggy"]))
        )

    return (
        find_nearby_pairs(checkpointed(sites), max_km)
        .select(
            col("a.station_id").alias("station_a"),
            col("b.station_id").alias("station_b"),
            "distance_km",
            count_days(intersect_masks("labelled")).alias("n_evenings"),
            count_days(build_agreement_mask).alias("n_agree"),
            count_days(intersect_masks("foggy")).alias("n_both_foggy"),
        )
        .filter(col("n_evenings") > 0)
    )


def find_nearby_pairs(
    sites: DataFrame, max_km: float, shard_size: int = STATIONS_PER_SHARD
) -> DataFrame:
    """Return each unique pair of sites at most ``max_km`` apart, as structs ``a`` and ``b``.

    Sites are mapped to the unit sphere, so the poles and the date line need no special handling.
    In a 3D grid with cells twice as wide as the search distance, a site's neighbours can lie in
    only eight cells, which turns the search into an equi-join.
    """
    chord = 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2)
    cell_size = 2 * chord + 1e-9
    latitude = radians("latitude")
    longitude = radians("longitude")
    cos_lat = cos(latitude)
    point = (cos_lat * cos(longitude), cos_lat * sin(longitude), sin(latitude))
    gridded = sites.select(
        struct(*sites.columns).alias("site"),
        *((value / cell_size).alias(axis) for axis, value in zip(_AXES, point)),
    )

    def build_cell_key(offsets: tuple[float, ...]) -> Column:
        return struct(
            *(
                floor(col(axis) + offset).alias(axis)
                for axis, offset in zip(_AXES, offsets)
            )
        )

    indexed_sites = gridded.select(
        col("site").alias("a"), build_cell_key((0, 0, 0)).alias("cube")
    )
    candidate_cells = array(
        *map(build_cell_key, itertools.product((-0.5, 0.5), repeat=len(_AXES)))
    )
    probe_sites = gridded.select(
        col("site").alias("b"), explode(candidate_cells).alias("cube")
    )

    shard_counts = indexed_sites.groupBy("cube").agg(
        ceil(count("*") / shard_size).alias("n_shards")
    )
    salt = pmod(xxhash64("a.station_id"), "n_shards")
    all_salts = explode(sequence(lit(0), col("n_shards") - 1))
    indexed_sites = indexed_sites.join(shard_counts, "cube").select(
        "a", "cube", salt.alias("shard")
    )
    probe_sites = probe_sites.join(shard_counts, "cube").select(
        "b", "cube", all_salts.alias("shard")
    )
    return (
        indexed_sites.join(probe_sites, ["cube", "shard"])
        .filter(col("a.station_id") < col("b.station_id"))
        .select("a", "b", _great_circle_km(col("a"), col("b")).alias("distance_km"))
        .filter(col("distance_km") <= max_km)
    )


def _build_label_bitmasks(evenings: DataFrame) -> DataFrame:
    """Build a per-station map from each 64-day period to bitmasks of labelled and foggy days."""
    epoch_day = unix_date("local_date")
    day_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(epoch_day, lit(_DAYS_PER_WORD))
    )
    bitmasks = struct(
        bit_or(day_bit).alias("labelled"),
        bit_or(when(col(LABEL), day_bit).otherwise(0)).alias("foggy"),
    )
    return (
        evenings.filter(isnotnull(LABEL))
        .groupBy("station_id", floor_div(epoch_day, _DAYS_PER_WORD).alias("period"))
        .agg(bitmasks.alias("word"))
        .groupBy("station_id")
        .agg(map_from_entries(collect_list(struct("period", "word"))).alias("masks"))
    )


def _great_circle_km(a: Column, b: Column) -> Column:
    def haversine(field: str) -> Column:
        return sin(radians(b[field] - a[field]) / 2) ** 2

    cos_lat_product = cos(radians(a["latitude"])) * cos(radians(b["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))
