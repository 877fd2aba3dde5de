"""Closed-form replays checked against applying every report / day in turn."""

import datetime as dt
import json

from pyspark.sql import functions as F

from bazaar.plans import ads, content, conversions
from bazaar.sources import api_pages as ap
from bazaar.sources.attachments import routed_reports, routed_rows
from helpers import rows

PAGE_SCHEMA = ("page_id long, source string, endpoint string, account string, request_day date, page int, "
               "fetched_at timestamp_ntz, http_status int, body string")


def tiktok_page(pid, account, day, page, fetched, records, code=0, total=1):
    body = {"code": code, "message": "OK", "data": {"page_info": {"page": page, "total_page": total},
                                                   "list": records}}
    return (pid, "tiktok", "report/integrated/get", account, day, page, fetched, 200, json.dumps(body))


def rec(campaign, day, spend, ad_type="PROMOTE"):
    return {"dimensions": {"campaign_id": campaign, "ad_type": ad_type, "stat_time_day": f"{day} 00:00:00"},
            "metrics": {"impressions": "10", "clicks": "1", "spend": spend, "conversion": "0", "result": "-1",
                        "currency": "USD"}}


def replay_tiktok_step_by_step(spark, pages):
    records = ap.tiktok_report_records(pages, keep_position=True)
    names = ap.tiktok_campaign_names(pages)
    runs = sorted({(r.run_day, r.advertiser_id) for r in records.select("run_day", "advertiser_id").collect()})
    table = spark.createDataFrame([], ads.TIKTOK_COLUMNS_DDL)
    for run_day, adv in runs:
        batch = records.where((F.col("run_day") == run_day) & (F.col("advertiser_id") == adv))
        table = ads.tiktok_merge_run(table, batch, run_day, names)
        table = spark.createDataFrame(table.collect(), ads.TIKTOK_COLUMNS_DDL)
    return table


def test_tiktok_restatement_and_id_reuse(spark):
    d = dt.date
    pages = [
        # run 1: two records
        tiktok_page(1, "A", d(2026, 8, 10), 1, dt.datetime(2026, 8, 10, 9), [rec("c1", "2026-08-09", "1.0"),
                                                                            rec("c2", "2026-08-10", "2.0")]),
        # run 2 restates c2 only: c2's id 2 is the top id and gets freed
        tiktok_page(2, "A", d(2026, 8, 11), 1, dt.datetime(2026, 8, 11, 9), [rec("c2", "2026-08-10", "2.5"),
                                                                            rec("c3", "2026-08-11", "-")]),
        # run 3: a failed page ends the run before its second page
        tiktok_page(3, "A", d(2026, 8, 12), 1, dt.datetime(2026, 8, 12, 9), [rec("c1", "2026-08-09", "1.5")],
                    total=3),
        tiktok_page(4, "A", d(2026, 8, 12), 2, dt.datetime(2026, 8, 12, 9, 1), [], code=40100, total=3),
        tiktok_page(5, "A", d(2026, 8, 12), 3, dt.datetime(2026, 8, 12, 9, 2), [rec("c9", "2026-08-12", "9")],
                    total=3),
        # run 4: only records outside its window -> no change
        tiktok_page(6, "B", d(2026, 8, 20), 1, dt.datetime(2026, 8, 20, 9), [rec("c1", "2026-08-01", "7")]),
    ]
    df = spark.createDataFrame(pages, PAGE_SCHEMA)
    names = ap.tiktok_campaign_names(df)
    closed = ads.tiktok_spend(ap.tiktok_report_records(df, keep_position=True), names)
    stepped = replay_tiktok_step_by_step(spark, df)
    assert rows(closed) == rows(stepped)
    got = {(r.campaign_id, r.id, r.spend) for r in closed.collect()}
    assert got == {("c2", 2, 2.5), ("c3", 3, None), ("c1", 4, 1.5)}


def test_tiktok_closed_form_matches_step_by_step_on_data(spark, data_dir):
    for sf in ("sf0.001", "odd"):
        pages = spark.read.parquet(f"{data_dir}/{sf}/api_pages.parquet")
        closed = ads.tiktok_spend(ap.tiktok_report_records(pages, keep_position=True), ap.tiktok_campaign_names(pages))
        assert rows(closed) == rows(replay_tiktok_step_by_step(spark, pages)), sf


def amazon_page(pid, fetched, records):
    return (pid, "amazon", "reports/spAdvertisedProduct", "P", None, 1, fetched, 200, json.dumps(records))


def arec(asin, day, spend):
    return {"campaignId": 1, "campaignName": "x", "advertisedSku": "s", "advertisedAsin": asin, "date": day,
            "impressions": 1, "clicks": 1, "spend": spend, "purchases30d": 0, "sales30d": 0.0, "costPerClick": 1.0}


def replay_amazon(records):
    table = []
    reports = {}
    for r in records:
        reports.setdefault((r["fetched_at"], r["page_id"]), []).append(r)
    for key in sorted(reports):
        batch = reports[key]
        asins = {r["asin"] for r in batch if r["asin"] is not None and r["asin"].strip() != ""}
        dates = {r["date"] for r in batch if r["date"] is not None}
        table = [r for r in table if not (r["asin"] in asins and r["date"] in dates)]
        table.extend(batch)
    return table


def test_amazon_reload_against_replay(spark, data_dir):
    t = dt.datetime
    invented = [
        amazon_page(1, t(2026, 8, 2), [arec("A1", "2026-08-01", 1.0), arec("A2", "2026-08-01", 2.0)]),
        # a second delivery of the day lists only A1: A2's first row survives
        amazon_page(2, t(2026, 8, 3), [arec("A1", "2026-08-01", 1.5), arec("", "2026-08-01", 9.0)]),
        # a two-day report deletes each asin x date combination
        amazon_page(3, t(2026, 8, 4), [arec("A2", "2026-08-02", 3.0), arec("A1", "2026-08-03", 4.0)]),
        amazon_page(4, t(2026, 8, 5), []),
        # a deliberately truncated report body, made up for the test
        (5, "amazon", "reports/spAdvertisedProduct", "P", None, 1, t(2026, 8, 6), 200, '[{"campaignId": 1'),
    ]
    # invented daily reports of many profiles that share some of their products
    profiles = [amazon_page(100 * day + p, t(2026, 8, day + 1), [arec(f"A{a}", f"2026-08-{d:02d}", float(p + a)) for a in range(p, p + 3) for d in {day, day - p % 2}])
                for day in range(2, 6) for p in range(8)]
    frames = [spark.createDataFrame(invented, PAGE_SCHEMA), spark.createDataFrame(profiles, PAGE_SCHEMA)] + [
        spark.read.parquet(f"{data_dir}/{sf}/api_pages.parquet") for sf in ("sf0.001", "odd")]
    cols = ["date", "asin", "spend"]
    for pages in frames:
        records = ap.amazon_report_records(pages)
        expected = replay_amazon([r.asDict() for r in records.collect()])
        got = rows(ads.amazon_ads_reload(records), cols)
        assert got == sorted((tuple(r[c] for c in cols) for r in expected), key=repr)


def test_rating_detail_refresh_against_replay(spark, data_dir):
    for sf in ("sf0.001", "sf0.01", "odd"):
        pages = spark.read.parquet(f"{data_dir}/{sf}/api_pages.parquet")
        products = ap.ozon_rating_products(pages)
        flat = {}
        for r in ap.flatten_ratings(products).collect():
            flat.setdefault(r.page_id, []).append(r)
        order = sorted({(r.fetched_at, r.page_id) for r in products.select("fetched_at", "page_id").collect()})
        skus_of = {}
        for r in products.select("page_id", "sku").collect():
            skus_of.setdefault(r.page_id, set()).add(r.sku)
        table = []
        for _, pid in order:
            table = [r for r in table if r.sku not in skus_of[pid]] + flat.get(pid, [])
        expected = sorted((tuple(r[c] for c in content.RATING_COLUMNS) for r in table), key=repr)
        assert rows(content.rating_detail_refresh(pages), content.RATING_COLUMNS) == expected, sf


ATTR_COLUMNS = ("message_id string, received_at timestamp_ntz, file_name string, row_no long, appsflyer_id string, "
                "event_name string, event_time_dt string, install_time_dt string, app_id string, media_source string, "
                "country_code string, campaign_id string, install_time string, blocked_reason string, "
                "blocked_sub_reason string, fraud_reason string, fraud_sub_reason string")


def replay_conversions(spark, rows_df):
    days = sorted({r[0] for r in rows_df.select(F.to_date("received_at")).distinct().collect()})
    clean = spark.createDataFrame([], conversions.CLEAN_DDL)
    store = spark.createDataFrame([], conversions.STORE_STATE_DDL)
    for day in days:
        day_rows = rows_df.where(F.to_date("received_at") == F.lit(day))
        clean, store = conversions.daily_load(clean, store, day_rows, day)
        clean = spark.createDataFrame(clean.collect(), conversions.CLEAN_DDL)
        store = spark.createDataFrame(store.collect(), conversions.STORE_STATE_DDL)
    return clean, store


def closed_conversions(rows_df):
    routes = routed_reports(rows_df)
    routed = routed_rows(rows_df, routes)
    events = conversions.activation_events(routed)
    fraud = conversions.fraud_rows(routed)
    return (conversions.clean_conversions(events, fraud, routes), conversions.fraud_store(fraud, routes),
            conversions.late_flag_removals(events, fraud, routes))


def conv(msg, received, n, device, event_time, install_time="2026-08-01 10:00:00"):
    return (msg, received, "partner_exports-conversions_30_day_from_install_2026-08-01.csv", n, device,
            " AF_realtime_activation ", event_time, install_time, "app", "src", "RU", "c1",
            None, None, None, None, None)


def flag(msg, received, n, device, install, stem="partner_exports-postattr_fraud_installs"):
    return (msg, received, f"{stem}_2026-08-01.csv", n, device, None, None, None, "app", "src", None, None,
            install, None, None, "bots", "")


def test_late_flag_purges_loaded_row(spark):
    t = dt.datetime
    data = [
        conv("m1", t(2026, 8, 2, 7), 1, " AbC ", "2026-08-01 23:30:00-05:00"),
        conv("m1", t(2026, 8, 2, 7), 2, "keep", "2026-08-01T10:00:00Z"),
        flag("m2", t(2026, 8, 3, 7), 1, "abc", "2026-08-01 09:00:00+03:00"),
        # a flag whose install is older than the retention purges on its own
        # day only and has expired by the next load
        flag("m3", t(2026, 8, 20, 7), 1, "keep", "2026-07-01 00:00:00"),
        conv("m4", t(2026, 8, 21, 7), 1, "keep", "2026-08-21 10:00:00"),
    ]
    df = spark.createDataFrame(data, ATTR_COLUMNS)
    clean, store, removed = closed_conversions(df)
    assert {(r.device_id, r.date) for r in clean.collect()} == {("keep", dt.date(2026, 8, 21))}
    d = dt.date
    assert rows(removed) == [("abc", d(2026, 8, 1), d(2026, 8, 2), d(2026, 8, 3)),
                             ("keep", d(2026, 8, 1), d(2026, 8, 2), d(2026, 8, 20))]
    step_clean, step_store = replay_conversions(spark, df)
    assert rows(clean) == rows(step_clean.select(*conversions.CLEAN_COLUMNS))
    assert rows(store) == rows(step_store.select(*conversions.STORE_COLUMNS))


def replay_conversions_in_python(events, fraud, days, retention=10, columns=conversions.CLEAN_COLUMNS[2:]):
    """The daily load, literally, over collected rows."""
    clean, store = {}, []
    loaded_on, removed_on = {}, {}
    for day in days:
        todays_fraud = [f for f in fraud if f.received_date == day]
        flagged = {f.match_id for f in store + todays_fraud if f.match_id is not None}
        batch = {}
        for e in sorted((e for e in events if e.received_date == day), key=lambda e: e.row_no):
            if e.device_id not in flagged:
                batch[(e.device_id, e.date)] = e
        clean.update(batch)
        for k in batch:
            loaded_on.setdefault(k, day)
        removed_on.update({k: day for k in clean if k[0] in flagged})
        clean = {k: v for k, v in clean.items() if k[0] not in flagged}
        cutoff = dt.datetime.combine(day, dt.time()) - dt.timedelta(days=retention)
        store = [f for f in store + todays_fraud if f.install_time is None or f.install_time >= cutoff]
        still = {f.match_id for f in store if f.match_id is not None}
        clean = {k: v for k, v in clean.items() if k[0] not in still}
    removed = {(k[0], k[1], loaded_on[k], removed_on[k]) for k in removed_on if k not in clean}
    return ({(k[0], k[1]) + tuple(v[c] for c in columns) for k, v in clean.items()},
            sorted((tuple(f[c] for c in conversions.STORE_COLUMNS) for f in store), key=repr), removed)


def test_clean_conversions_closed_form_matches_daily_loads(spark, data_dir):
    for sf in ("sf0.001", "sf0.01", "odd"):
        df = spark.read.parquet(f"{data_dir}/{sf}/attribution_rows.parquet")
        routes = routed_reports(df)
        routed = routed_rows(df, routes)
        events = conversions.activation_events(routed).collect()
        fraud = conversions.fraud_rows(routed).collect()
        days = sorted({r.received_date for r in routes.collect()})
        clean, store, removed = closed_conversions(df)
        want_clean, want_store, want_removed = replay_conversions_in_python(events, fraud, days)
        assert set(rows(clean)) == want_clean, sf
        assert rows(store) == want_store, sf
        assert set(rows(removed)) == want_removed, sf


def test_attribution_comes_from_the_last_row_written(spark, data_dir):
    for sf in ("sf0.001", "odd"):
        df = spark.read.parquet(f"{data_dir}/{sf}/attribution_rows.parquet")
        routes = routed_reports(df)
        routed = routed_rows(df, routes)
        events, fraud = conversions.activation_events(routed), conversions.fraud_rows(routed)
        place = ["message_id", "file_name", "row_no"]
        clean, _, _ = replay_conversions_in_python(events.collect(), fraud.collect(), sorted({r.received_date for r in routes.collect()}), columns=place)
        source = {tuple(r[c] for c in place): r for r in df.collect()}
        want = set()
        for device, date, *at in clean:
            row = source[tuple(at)]
            want.add((device, date) + tuple(None if row[c] is None else row[c].strip() for c in conversions.ATTRIBUTION_COLUMNS))
        got = conversions.clean_conversion_attribution(df, events, fraud, routes)
        assert len(want) == got.count() > 0
        assert set(rows(got.drop("touch_time"))) == want, sf


def test_touch_times_keep_the_wall_clock(spark):
    # Made-up report rows: an offset, blank text, and a second row of the device that wins.
    head = "message_id string, received_at timestamp_ntz, file_name string, row_no long, appsflyer_id string, event_name string, "
    text = ["event_time_dt", "install_time_dt", "attributed_touch_time", "attributed_touch_type", "app_id", "media_source", "country_code", "campaign_id",
            "campaign", "agency", "af_siteid", "af_adset_id", "af_adset", "install_time", "fraud_reason", "fraud_sub_reason", "blocked_reason", "blocked_sub_reason"]

    def row(n, device, touch, campaign):
        values = {"event_time_dt": "2026-08-01 10:00:00", "attributed_touch_time": touch, "campaign": campaign, "agency": " "}
        return ("m", dt.datetime(2026, 8, 2), "partner_exports-conversions_30_day_from_install_2026-08-02.csv", n, device,
                conversions.ACTIVATION, *[values.get(c) for c in text])

    df = spark.createDataFrame([row(1, "a", "2026-08-01 09:00:00+03:00", " One "), row(2, "b", "2026-08-01 09:00:00", "old"), row(3, "B ", " ", None)],
                               head + ", ".join(f"{c} string" for c in text))
    routes = routed_reports(df)
    routed = routed_rows(df, routes)
    got = conversions.clean_conversion_attribution(df, conversions.activation_events(routed), conversions.fraud_rows(routed), routes)
    assert rows(got, ["device_id", "touch_time", "campaign", "partner"]) == [("a", dt.datetime(2026, 8, 1, 9), "One", ""), ("b", None, None, "")]


def test_tiktok_result_metrics_follow_the_latest_report(spark):
    # Made-up report records: the second run restates c1 with unreadable values.
    def metrics(record, **values):
        return {**record, "metrics": {**record["metrics"], **values}}

    pages = [tiktok_page(1, "A", dt.date(2026, 8, 10), 1, dt.datetime(2026, 8, 10, 9), [
                 metrics(rec("c1", "2026-08-09", "1.0"), cost_per_result="2.5", result_rate="0.1"),
                 metrics(rec("c2", "2026-08-09", "1.0"), cost_per_result="4", video_views_p100="7")]),
             tiktok_page(2, "A", dt.date(2026, 8, 11), 1, dt.datetime(2026, 8, 11, 9), [
                 metrics(rec("c1", "2026-08-09", "1.0"), cost_per_result="-", result_rate="1e3", conversion_rate="8.33")])]
    got = ads.tiktok_result_metrics(spark.createDataFrame(pages, PAGE_SCHEMA))
    assert got.columns == ads.TIKTOK_KEY + ads.RESULT_METRICS
    assert rows(got.drop("ad_type", "stat_day")) == [("c1", None, 8.33, None, None, None), ("c2", None, None, 4.0, None, 7.0)]


def test_result_metrics_have_the_rows_of_the_stored_table(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/api_pages.parquet")
    stored = ads.tiktok_spend(ap.tiktok_report_records(pages, keep_position=True), ap.tiktok_campaign_names(pages))
    assert rows(ads.tiktok_result_metrics(pages), ads.TIKTOK_KEY) == rows(stored, ads.TIKTOK_KEY)
