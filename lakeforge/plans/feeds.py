"""Incident feeds: each source's own fields mapped to the common incident schema."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lakeforge.functions.records import json_text, parse_json

# Common bronze columns every feed is mapped onto.
COMMON_COLUMNS = ["source", "city", "country", "incident_id", "incident_type", "incident_date",
                  "latitude", "longitude", "ingestion_timestamp"]

# Source field names of each public feed for the common id, type, date and coordinates,
# with the constant city and country each feed is tagged with.
FEED_SPECS = {
    "chicago": {"fields": {"incident_id": "Case_Number", "incident_type": "Primary_Type",
                           "incident_date": "Date", "latitude": "Latitude",
                           "longitude": "Longitude"},
                "constants": {"city": "Chicago", "country": "USA"}},
    "new_york": {"fields": {"incident_id": "unique_key", "incident_type": "complaint_type",
                            "incident_date": "created_date", "latitude": "latitude",
                            "longitude": "longitude"},
                 "constants": {"city": "New_York", "country": "USA"}},
    "philadelphia": {"fields": {"incident_id": "dc_key", "incident_type": "text_general_code",
                                "incident_date": "dispatch_date_time", "latitude": "lat",
                                "longitude": "lng"},
                     "constants": {"city": "Philadelphia", "country": "USA"}},
}

COMMON_TYPES = {"latitude": "double", "longitude": "double"}


def conform_feed(df: DataFrame, source: str, fields: Mapping[str, str],
                 constants: Mapping[str, str] | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """One ``select`` mapping a feed's fields onto the common schema: mapped fields are
    renamed (and typed), constants tag the feed, ``source`` names it and the ingestion
    time is added when absent. Fields named in ``keep`` pass through unchanged."""
    cols = {"source": F.lit(source)}
    for target, field in fields.items():
        c = F.col(f"`{field}`")
        cols[target] = c.try_cast(COMMON_TYPES[target]) if target in COMMON_TYPES else c.cast("string")
    for target, value in (constants or {}).items():
        cols.setdefault(target, F.lit(value))
    if "ingestion_timestamp" not in cols:
        cols["ingestion_timestamp"] = (F.col("ingestion_timestamp")
                                       if "ingestion_timestamp" in df.columns else
                                       F.date_format(F.current_timestamp(),
                                                     "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    out = [cols.get(c, F.lit(None).cast("string")).alias(c) for c in COMMON_COLUMNS]
    out += [F.col(f"`{k}`") for k in keep if k not in COMMON_COLUMNS]
    return df.select(out)


def union_feeds(frames: Sequence[DataFrame]) -> DataFrame:
    """Union feeds by column name; a column missing from a feed is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def unnest_records(df: DataFrame, col: str, schema: str, path: str | None = None) -> DataFrame:
    """One row per element of a JSON document's array: a top-level array, or the array at
    ``path`` (``rows``, or ``features`` whose elements hold ``properties``)."""
    if path is None:
        parsed = F.from_json(F.col(col), f"array<struct<{schema}>>")
        return df.select(F.explode(parsed).alias("_lf_r")).select("_lf_r.*")
    if path == "features":
        parsed = F.from_json(F.col(col),
                             f"struct<features: array<struct<properties: struct<{schema}>>>>")
        return (df.select(F.explode(parsed["features"]).alias("_lf_f"))
                .select("_lf_f.properties.*"))
    parsed = F.from_json(F.col(col), f"struct<`{path}`: array<struct<{schema}>>>")
    return df.select(F.explode(parsed[path]).alias("_lf_r")).select("_lf_r.*")


# Pages as the paged services answer them

#: Bronze columns that a page's records fill.
PAGE_FIELDS = ["incident_id", "incident_type", "incident_date", "latitude", "longitude", "street_name", "outcome_status"]


@dataclass(frozen=True)
class PagedService:
    """Where a service's answer holds its records, and its names for ``PAGE_FIELDS`` (None: it has none)."""

    city: str
    fields: tuple[str | None, ...]
    records: str | None = None  # field of the answer that lists the records; None: the answer is the list
    inside: str | None = None  # field of each list element that holds the record


PAGED_SERVICES = {
    "city_portal": PagedService("Chicago", ("Case_Number", "Primary_Type", "Date", "Latitude", "Longitude", None, None),
                                "features", "properties"),
    "complaints_311": PagedService("New_York", ("unique_key", "complaint_type", "created_date", "latitude", "longitude",
                                                "address", "status")),
    "dispatch_feed": PagedService("Philadelphia", ("dc_key", "text_general_code", "dispatch_date_time", "lat", "lng",
                                                   "location_block", "dc_dist"), "rows"),
}
#: A page of text takes many times its size once it is parsed.
PAGES_AT_ONCE = 50
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def page_records(source: str, body: str | None, services: Mapping[str, PagedService] = PAGED_SERVICES
                 ) -> list[dict] | None:
    """The records of one page by ``PAGE_FIELDS``, or None if the body is not an answer of its service."""
    service, found = services.get(source), parse_json(body)
    if service is not None and service.records is not None:
        found = found.get(service.records) if isinstance(found, dict) else None
    if service is None or not isinstance(found, list):
        return None
    if service.inside is not None:
        found = [r.get(service.inside) if isinstance(r, dict) else None for r in found]
    if not all(isinstance(r, dict) for r in found):
        return None
    return [{target: json_text(r.get(name)) if name else None for target, name in zip(PAGE_FIELDS, service.fields)} for r in found]


def _parsed(pages: DataFrame, services: Mapping[str, PagedService], keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of every page, with its records. Only ``PAGES_AT_ONCE`` pages are Python objects at a time."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(f, pa.string()) for f in PAGE_FIELDS]))
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                found = [page_records(s.as_py(), b.as_py(), services) for s, b in zip(part["source"], part["body"])]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(found, kind)], names=[*keep, "_lf_records"])

    records = ArrayType(StructType([StructField(f, StringType()) for f in PAGE_FIELDS]))
    return pages.mapInArrow(parse, StructType([*(pages.schema[c] for c in keep), StructField("_lf_records", records)]))


def bronze_from_pages(pages: DataFrame, services: Mapping[str, PagedService] = PAGED_SERVICES) -> DataFrame:
    """One bronze row per record of every valid page, with ``page_id`` and ``record_index`` (from 0).

    Text stays as sent, a number becomes its literal text. Coordinates that are neither a number
    nor its text are null. Pages that are repeated give their rows again.
    """
    city = F.create_map(*[F.lit(x) for name, s in services.items() for x in (name, s.city)])
    rows = _parsed(pages, services, ["page_id", "source", "fetched_at"]).select("page_id", "source", "fetched_at", F.posexplode("_lf_records").alias("record_index", "r"))
    number = {c: F.when(F.col(f"r.{c}").rlike(DECIMAL), F.col(f"r.{c}").try_cast("double")).alias(c) for c in ("latitude", "longitude")}
    return rows.select("page_id", "record_index", "source", city[F.col("source")].alias("city"), F.lit("USA").alias("country"),
                       "r.incident_id", "r.incident_type", "r.incident_date", number["latitude"], number["longitude"],
                       F.col("fetched_at").alias("ingestion_timestamp"), "r.street_name", "r.outcome_status")


def split_pages(pages: DataFrame, services: Mapping[str, PagedService] = PAGED_SERVICES) -> tuple[DataFrame, DataFrame]:
    """The bronze rows of valid pages, and the pages of unknown services or with another answer (an error, a cut-off text)."""
    return bronze_from_pages(pages, services), _parsed(pages, services, pages.columns).where("_lf_records is null").drop("_lf_records")
