"""Member wide table, daily payments and the payment history."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from learnlytics.operators import history, members
from learnlytics.operators.cleanse import clean_log
from learnlytics.plans import members as member_plans
from learnlytics.sources.logs import SPECS


def cleaned(spark, table, *texts):
    return clean_log(spark.createDataFrame([(t,) for t in texts], "line string"), SPECS[table]).rows


def test_wide_table_sums_all_days_and_picks_first_row(spark):
    # Made-up members, registrations and payments for the test.
    member = cleaned(spark, "dwd_member",
                     '{"uid":1,"ad_id":1,"memberlevel":"2","dt":"20190722","dn":"webA"}',
                     '{"uid":2,"ad_id":9,"memberlevel":"1","dt":"20190722","dn":"webA"}')
    regtype = cleaned(spark, "dwd_member_regtype",
                      '{"uid":1,"createtime":"b","appregurl":"u_b","websiteid":1,"dn":"webA"}',
                      '{"uid":1,"createtime":"a","appregurl":"u_a","websiteid":1,"dn":"webA"}')
    ad = cleaned(spark, "dwd_base_ad", '{"adid":1,"adname":"ad1","dn":"webA"}')
    site = cleaned(spark, "dwd_base_website", '{"siteid":1,"sitename":"s1","dn":"webA"}')
    pay = cleaned(spark, "dwd_pcentermempaymoney",
                  '{"uid":1,"paymoney":"10.5","vip_id":1,"dt":"20190720","dn":"webA"}',
                  '{"uid":1,"paymoney":"n/a","vip_id":2,"dt":"20190721","dn":"webA"}',
                  '{"uid":1,"paymoney":"1","vip_id":7,"dt":"20190722","dn":"webA"}')
    vip = cleaned(spark, "dwd_vip_level",
                  '{"vip_id":1,"vip_level":"gold","start_time":"2019","next_level":"a","dn":"webA"}',
                  '{"vip_id":2,"vip_level":"silver","start_time":"2018","next_level":"b","dn":"webA"}')
    wide = {r.uid: r for r in members.member_wide(member, regtype, ad, site, pay, vip).collect()}
    one = wide[1]
    # Two registrations double every payment; the unparseable amount adds nothing.
    assert one.paymoney == Decimal("23.0000")
    assert one.reg_createtime == "a" and one.appregurl == "u_a"
    assert one.vip_id == 1 and one.vip_level == "silver" and one.vip_start_time == "2018"
    assert one.vip_next_level == "b" and one.adname == "ad1" and one.sitename == "s1"
    two = wide[2]
    assert two.paymoney is None and two.adname is None and two.siteid is None and two.vip_id is None
    assert list(members.member_wide(member, regtype, ad, site, pay, vip).columns) == members.MEMBER_WIDE_COLUMNS


def test_top_payers_order_and_ties(spark):
    rows = [(u, "1", Decimal(p) if p else None, "20190722", "webA") for u, p in
            [(5, "10"), (3, "10"), (4, None), (1, "5"), (2, "7")]]
    wide = spark.createDataFrame(rows, "uid int, memberlevel string, paymoney decimal(20,4), dt string, dn string")
    for c in members.TOP_PAYER_COLUMNS:
        if c not in wide.columns and c != "rownum":
            wide = wide.withColumn(c, F.lit(None).cast("string"))
    got = [(r.uid, r.rownum) for r in members.top_payers(wide).orderBy("rownum").collect()]
    assert got == [(3, 1), (5, 2), (2, 3)]


def daily_rows(spark, data):
    return spark.createDataFrame(
        [(u, "webA", Decimal(p) if p is not None else None, lvl, d) for u, p, lvl, d in data],
        "uid int, dn string, paymoney decimal(20,4), vip_level string, start_time date")


def test_history_worked_example(spark):
    daily = daily_rows(spark, [(1, "100", "gold", dt.date(2019, 7, 20)), (1, "50", "silver", dt.date(2019, 7, 22))])
    got = sorted((r.paymoney, r.start_time, r.end_time) for r in history.rebuild_history(daily).collect())
    assert got == [(Decimal("100.0000"), dt.date(2019, 7, 20), dt.date(2019, 7, 22)),
                   (Decimal("150.0000"), dt.date(2019, 7, 22), dt.date(9999, 12, 31))]


def test_folding_days_equals_rebuild_and_reruns_do_not_double(spark, scratch):
    data = [(1, "100", "a", dt.date(2019, 7, 20)), (1, None, "b", dt.date(2019, 7, 21)),
            (1, "50", "c", dt.date(2019, 7, 22)), (2, None, "a", dt.date(2019, 7, 21)),
            (2, "5", "b", dt.date(2019, 7, 23)), (3, "1", "a", dt.date(2019, 7, 22))]
    daily = daily_rows(spark, data)
    expected = sorted(map(tuple, history.rebuild_history(daily).select(*history.HISTORY_COLUMNS).collect()), key=str)
    stored = member_plans.member_history(spark, scratch)
    days = [dt.date(2019, 7, d) for d in (20, 21, 22, 23)]
    # Fold in order, rerun one day, then fold an earlier day again late, and take a day's payments away and bring them back.
    for day, share in [(d, 1) for d in days] + [(days[2], 1), (days[0], 1), (days[1], 0), (days[1], 1)]:
        rows = daily.where(F.col("start_time") == F.lit(day)).where(F.lit(share == 1))
        member_plans.fold_member_day(stored, rows, day)
    assert stored.rows().where("batch = 3").select("uid").collect() == [(2,)]  # the only one who paid on the last day
    current = history.history_rows(stored.read())
    got = sorted(map(tuple, current.select(*history.HISTORY_COLUMNS).collect()), key=str)
    assert got == expected
    open_rows = [r for r in got if r[4] == dt.date(9999, 12, 31)]
    assert sorted(r[0] for r in open_rows) == [1, 2, 3]


def test_daily_payments_drop_unknown_tiers(spark):
    pay = cleaned(spark, "dwd_pcentermempaymoney",
                  '{"uid":1,"paymoney":"1.5","vip_id":1,"dt":"20190720","dn":"webA"}',
                  '{"uid":1,"paymoney":"2","vip_id":2,"dt":"20190720","dn":"webA"}',
                  '{"uid":1,"paymoney":"2","vip_id":9,"dt":"20190720","dn":"webA"}')
    vip = cleaned(spark, "dwd_vip_level", '{"vip_id":1,"vip_level":"a","dn":"webA"}',
                  '{"vip_id":2,"vip_level":"b","dn":"webA"}')
    (row,) = members.member_daily_payments(pay, vip).collect()
    assert row.paymoney == Decimal("3.5000") and row.vip_level == "b"
    assert row.start_time == dt.date(2019, 7, 20) and row.end_time == dt.date(9999, 12, 31)


def test_a_key_shared_by_many_rows_joins_once(spark):
    # Made-up members and registrations without an id: all count as member 0.
    member = cleaned(spark, "dwd_member", *['{"ad_id":1,"dt":"20190722","dn":"webA"}'] * 300)
    regtype = cleaned(spark, "dwd_member_regtype", *['{"createtime":"a","dn":"webA"}'] * 200)
    pay = cleaned(spark, "dwd_pcentermempaymoney", *['{"paymoney":"2","vip_id":1,"dt":"20190720","dn":"webA"}'] * 100)
    ad = cleaned(spark, "dwd_base_ad", '{"adid":1,"adname":"ad1","dn":"webA"}')
    site = cleaned(spark, "dwd_base_website", '{"siteid":1,"sitename":"s1","dn":"webA"}')
    vip = cleaned(spark, "dwd_vip_level", '{"vip_id":1,"vip_level":"gold","dn":"webA"}')
    row = members.member_wide(member, regtype, ad, site, pay, vip).collect()
    assert [(r.uid, r.paymoney, r.adname) for r in row] == [(0, Decimal(300 * 200 * 200), "ad1")]
