"""Typing raw log lines into cleaned rows."""

from decimal import Decimal

from learnlytics.functions import is_json_object_sql, lenient_int_sql
from learnlytics.functions.values import is_signed_integer_sql
from learnlytics.operators.cleanse import clean_log
from learnlytics.sources.logs import SPECS


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def test_only_json_objects_count_and_missing_ints_are_zero(spark):
    df = lines(spark, '{"adid":"7","adname":"a","dn":"webA"}', "{}", "[1]", "null", '{"adid":', "", "   ",
               '  {"adid": 8}  ', '{"adid": 9} trailing')
    rows = clean_log(df, SPECS["dwd_base_ad"]).rows.collect()
    assert sorted(r.adid for r in rows) == [0, 7, 8]
    empty = [r for r in rows if r.adid == 0][0]
    assert empty.adname is None and empty.dn is None


def test_repeated_lines_stay_repeated(spark):
    line = '{"adid":1,"adname":"x","dn":"webA"}'
    assert clean_log(lines(spark, line, line), SPECS["dwd_base_ad"]).rows.count() == 2


def test_non_numeric_int_goes_to_quarantine(spark):
    df = lines(spark, '{"adid":"N/A","adname":"x","dn":"webA"}', '{"adid":"3.9","dn":"webB"}')
    result = clean_log(df, SPECS["dwd_base_ad"])
    assert [r.adid for r in result.rows.collect()] == [3]
    bad = result.quarantine.collect()
    assert len(bad) == 1 and "adid" in bad[0].reason


def test_lines_that_are_no_object_go_to_quarantine(spark):
    # Made-up damaged lines for the test.
    df = lines(spark, '{"adid":"1","dn":"webA"}', '{"adid":"2","dn"', "[]", "", None, '{"adid":"x"}')
    for keep_parsed in (False, True):
        result = clean_log(df, SPECS["dwd_base_ad"], keep_parsed)
        assert [r.adid for r in result.rows.collect()] == [1]
        assert sorted((str(r.line), r.reason) for r in result.quarantine.collect()) == sorted([
            ('{"adid":"2","dn"', "not a JSON object"), ("[]", "not a JSON object"), ("", "not a JSON object"),
            ("None", "not a JSON object"), ('{"adid":"x"}', "non-numeric int field: adid")])
        result.release()


def test_member_masks(spark):
    # Made-up member profiles for the test.
    df = lines(
        spark,
        '{"uid":1,"fullname":"王小明","phone":"13800001234","password":"secret","dt":"20190722","dn":"webA"}',
        '{"uid":2,"fullname":"","phone":"123","password":"","dt":"20190722","dn":"webA"}',
        '{"uid":3,"dt":"20190722","dn":"webA"}',
    )
    rows = {r.uid: r for r in clean_log(df, SPECS["dwd_member"]).rows.collect()}
    assert (rows[1].fullname, rows[1].phone, rows[1].password) == ("王xx", "138*****1234", "******")
    assert (rows[2].fullname, rows[2].phone, rows[2].password) == ("xx", "***", "******")
    assert (rows[3].fullname, rows[3].phone, rows[3].password) == (None, None, None)


def test_register_source_names_and_key_spellings(spark):
    df = lines(
        spark,
        '{"uid":1,"regsource":"1","webA":"old","dn":"webA"}',
        '{"uid":2,"regsource":"4","domain":"new","dn":"webA"}',
        '{"uid":3,"regsource":" 1","dn":"webA"}',
        '{"uid":4,"dn":"webA"}',
    )
    rows = {r.uid: r for r in clean_log(df, SPECS["dwd_member_regtype"]).rows.collect()}
    assert [rows[i].regsourcename for i in (1, 2, 3, 4)] == ["PC", "WeChat", "other", "other"]
    assert rows[1].domain == "old" and rows[2].domain == "new"


def test_scores_round_half_up_and_defaults(spark):
    df = lines(spark, '{"pointid":1,"score":"2.25"}', '{"pointid":2,"score":2.24}', '{"pointid":3}',
               '{"pointid":4,"score":"-2.25"}')
    rows = {r.pointid: r.score for r in clean_log(df, SPECS["dwd_qz_point"]).rows.collect()}
    assert rows == {1: Decimal("2.3"), 2: Decimal("2.2"), 3: None, 4: Decimal("-2.3")}
    q = lines(spark, '{"questionid":1}', '{"questionid":2,"score":"n/a","splitscore":"1.05"}')
    qrows = {r.questionid: (r.score, r.splitscore) for r in clean_log(q, SPECS["dwd_qz_question"]).rows.collect()}
    assert qrows == {1: (Decimal("0.0"), Decimal("0.0")), 2: (None, Decimal("1.1"))}


def test_sales_values_become_null_and_rows_stay(spark):
    df = lines(spark, '{"courseid":"x","orderid":"1","sellmoney":"n/a","createtime":"bad","dt":"20190720"}',
               '{"courseid":"5","orderid":"2","sellmoney":"10.005","createtime":"2019-07-20 00:10:05"}')
    rows = {r.orderid: r for r in clean_log(df, SPECS["dwd_course_shopping_cart"]).rows.collect()}
    assert rows["1"].courseid is None and rows["1"].sellmoney is None and rows["1"].createtime is None
    assert rows["2"].courseid == 5 and rows["2"].sellmoney == Decimal("10.01")
    assert rows["2"].createtime.isoformat() == "2019-07-20T00:10:05"


def test_payment_time_key_spellings(spark):
    from learnlytics.sources.logs import BUCKETED_PAY_SPEC
    df = lines(spark, '{"orderid":"1","createtime":"2019-07-20 00:00:01","createitme":"2019-07-20 00:00:02"}')
    plain = clean_log(df, SPECS["dwd_course_pay"]).rows.first().createtime
    bucketed = clean_log(df, BUCKETED_PAY_SPEC).rows.first().createtime
    assert plain.second == 1 and bucketed.second == 2


def test_loader_parses_each_line_once(spark):
    df = lines(spark, '{"uid":1}')
    plan = clean_log(df, SPECS["dwd_member"]).rows._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and plan.count("json_tuple") == 1


def test_one_object_per_line_and_whole_fields(spark):
    # Made-up lines: two objects, text after an object, and white space around one.
    lines = ['{"a":1}{"b":2}', '{"a":1} junk}', ' {"a":1} ', "{}", "[1]", "", '{"a":1},{"b":2}']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.line for r in df.where(is_json_object_sql("line")).collect()] == [' {"a":1} ', "{}"]
    got = spark.createDataFrame([("1\n",), ("1",), (" 1",)], "x string").selectExpr(is_signed_integer_sql("x")).collect()
    assert [r[0] for r in got] == [False, True, False]
    assert spark.createDataFrame([("7.99999999999",)], "x string").selectExpr(lenient_int_sql("x")).first()[0] == 7


def test_numbers_keep_their_characters(spark):
    # Made-up lines: numbers in texts, escaped quotes, nested values.
    df = lines(spark, '{"uid":7.9,"paymoney":1.50,"vip_id":"3","dn":"webA"}', ' { "uid" : 1e1, "paymoney" : 1e3 ,"dn":"a: 2.50,"}',
               '{"dn":"x\\": 1.50","paymoney":-0.10,"uid":2}', '{"dn":{"a":1.50},"paymoney":"2.50","uid":3}', '{"paymoney":150,"uid":4,"dt":2.0}')
    rows = {r.uid: (r.paymoney, r.dn) for r in clean_log(df, SPECS["dwd_pcentermempaymoney"]).rows.collect()}
    assert rows == {7: ("1.50", "webA"), 10: ("1e3", "a: 2.50,"), 2: ("-0.10", 'x": 1.50'), 3: ("2.50", '{"a":1.5}'), 4: ("150", None)}
    # A very long text is skipped without recursion.
    long = lines(spark, '{"uid":1,"paymoney":"' + "a\\n" * 200_000 + '","vip_id":2.50}')
    assert len(clean_log(long, SPECS["dwd_pcentermempaymoney"]).rows.first().paymoney) == 400_000
