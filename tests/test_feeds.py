"""Feed conforming and paged reads on small made-up pages (invented for the tests)."""

import json

from lakeforge.plans import feeds
from lakeforge.plans.feeds import FEED_SPECS, conform_feed, union_feeds, unnest_records
from lakeforge.sources.paged import read_paged

PROPS = "Case_Number string, Primary_Type string, Date string, Latitude double, Longitude double"


def test_unnest_and_conform_each_envelope(spark):
    chicago = json.dumps({"features": [{"properties": {"Case_Number": "C1", "Primary_Type": "THEFT",
                                                       "Date": "2025-01-02T00:00:00.000",
                                                       "Latitude": 41.8, "Longitude": -87.6}}]})
    philly = json.dumps({"rows": [{"dc_key": "P1", "text_general_code": "Fire",
                                   "dispatch_date_time": "2025-01-03", "lat": None, "lng": -75.1}]})
    nyc = json.dumps([{"unique_key": "N1", "complaint_type": "Noise", "created_date": "2025-01-04",
                       "latitude": 40.7, "longitude": -74.0, "extra": "x"}])
    pages = spark.createDataFrame([(chicago, philly, nyc)], "c string, p string, n string")
    c = unnest_records(pages, "c", PROPS, "features")
    p = unnest_records(pages, "p", "dc_key string, text_general_code string, "
                       "dispatch_date_time string, lat double, lng double", "rows")
    n = unnest_records(pages, "n", "unique_key string, complaint_type string, "
                       "created_date string, latitude double, longitude double")
    frames = [conform_feed(df, name, FEED_SPECS[name]["fields"], FEED_SPECS[name]["constants"])
              for df, name in [(c, "chicago"), (p, "philadelphia"), (n, "new_york")]]
    rows = {r.incident_id: r for r in union_feeds(frames).collect()}
    assert rows["C1"].city == "Chicago" and rows["C1"].incident_type == "THEFT"
    assert rows["P1"].latitude is None and rows["P1"].longitude == -75.1
    assert rows["N1"].source == "new_york" and rows["N1"].incident_date == "2025-01-04"
    assert all(r.ingestion_timestamp for r in rows.values())


def test_paged_read_stops_at_short_page(spark):
    data = [{"i": k, "s": f"r{k}"} for k in range(23)]

    def fetch(offset, limit):
        return data[offset:offset + limit]

    schema = spark.createDataFrame([], "i long, s string").schema
    df = read_paged(spark, fetch, schema, page_size=5, parallelism=3)
    assert sorted(r.i for r in df.collect()) == list(range(23))
    exact = read_paged(spark, lambda o, l: data[:20][o:o + l], schema, page_size=5, parallelism=2)
    assert exact.count() == 20


def test_more_pages_than_are_parsed_at_once(spark):
    n = feeds.PAGES_AT_ONCE * 2 + 7
    # Made-up pages; the last one is cut off.
    pages = [(i, "complaints_311", f'[{{"unique_key": "a{i}"}}, {{"unique_key": "b{i}"}}]', "2025-01-01") for i in range(n)]
    pages.append((n, "complaints_311", '[{"unique_key": ', "2025-01-01"))
    records, rejected = feeds.split_pages(spark.createDataFrame(pages, "page_id long, source string, body string, fetched_at string").coalesce(1))
    assert sorted(r[0] for r in records.select("incident_id").collect()) == sorted(f"{x}{i}" for x in "ab" for i in range(n))
    assert [tuple(r) for r in rejected.collect()] == [pages[-1]]
