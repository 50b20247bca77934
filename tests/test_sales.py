"""Course-sales joins: four strategies, one result."""

from learnlytics.operators import sales
from learnlytics.operators.cleanse import clean_log
from learnlytics.plans import sales as sales_plans
from learnlytics.sources.logs import SPECS


def test_strategies_agree(spark, small_dir):
    results = [
        sorted(map(tuple, f(spark, small_dir).collect()), key=str)
        for f in (sales_plans.dws_salecourse_detail, sales_plans.salecourse_broadcast_join,
                  sales_plans.salecourse_salted_join, sales_plans.salecourse_bucketed_join)
    ]
    assert results[0] and all(r == results[0] for r in results)


def lines(spark, table, *texts):
    return clean_log(spark.createDataFrame([(t,) for t in texts], "line string"), SPECS[table]).rows


def test_unpaid_line_of_unknown_course_keeps_its_keys(spark):
    course = lines(spark, "dwd_sale_course", '{"courseid":1,"coursename":"c1","dt":"20190720","dn":"webA"}')
    cart = lines(spark, "dwd_course_shopping_cart",
                 '{"courseid":9,"orderid":"o1","dt":"20190720","dn":"webA"}',
                 '{"courseid":1,"orderid":"o2","dt":"20190720","dn":"webA"}',
                 '{"orderid":"o3","dt":"20190720","dn":"webA"}')
    pay = lines(spark, "dwd_course_pay", '{"orderid":"o2","paymoney":"5","dt":"20190721","dn":"webA"}',
                '{"orderid":"o2","paymoney":"6","dt":"20190720","dn":"webA"}')
    for detail in (sales.salecourse_detail(course, cart, pay), sales.salted_detail(course, cart, pay, salts=7)):
        rows = {r.orderid: r for r in detail.collect()}
        assert len(rows) == 3
        assert rows["o1"].courseid == 9 and rows["o1"].coursename is None and rows["o1"].paymoney is None
        assert rows["o2"].coursename == "c1" and str(rows["o2"].paymoney) == "6.00"
        assert rows["o3"].courseid is None


def test_only_hot_courses_are_copied(spark):
    # Made-up carts: one course has half of all lines, others a few each, some none.
    hot = [f'{{"courseid":5,"orderid":"h{k}","dt":"20190720","dn":"webA"}}' for k in range(400)]
    rest = [f'{{"courseid":{k % 100 + 10},"orderid":"r{k}","dt":"20190720","dn":"webA"}}' for k in range(400)]
    cart = lines(spark, "dwd_course_shopping_cart", *hot, *rest, '{"orderid":"n"}')
    course = lines(spark, "dwd_sale_course", *[f'{{"courseid":{k},"coursename":"c{k}","dt":"20190720","dn":"webA"}}' for k in range(60)])
    pay = lines(spark, "dwd_course_pay", '{"orderid":"h1","paymoney":"5","dt":"20190720","dn":"webA"}')
    assert sales.hot_courses(cart, 0.05) == [5]
    same = [sorted(map(tuple, d.collect()), key=str) for d in (sales.salted_detail(course, cart, pay, 20), sales.salecourse_detail(course, cart, pay))]
    assert same[0] == same[1] and len(same[0]) == 801


def test_bucketed_join_reads_buckets_without_exchange(spark, small_dir):
    from learnlytics.plans.warehouse import cleaned, load_bucketed
    from learnlytics.session import new_run_dir
    from learnlytics.sources.logs import BUCKETED_CART_SPEC, BUCKETED_PAY_SPEC, RawLogs

    logs = RawLogs(spark, small_dir)
    warehouse = new_run_dir(spark, "bucket-test")
    cart = load_bucketed(logs, BUCKETED_CART_SPEC, warehouse)
    pay = load_bucketed(logs, BUCKETED_PAY_SPEC, warehouse)
    with sales_plans.bucket_joins_on_leading_key(spark):
        detail = sales.bucketed_detail(cleaned(logs, "dwd_sale_course").rows, cart, pay, 1000)
        plan = detail._jdf.queryExecution().executedPlan().toString()
    smj = plan[plan.index("SortMergeJoin"):]
    assert "Exchange" not in smj.split("BroadcastExchange")[0]
    assert "Bucketed: true" in plan
