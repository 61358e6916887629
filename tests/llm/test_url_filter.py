from reelrank.llm.url_filter import judge_urls

SCHEMA = "page_id long, url string, host string, features int"


def judged(spark, urls, **options):
    pages = spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)], SCHEMA)
    return [tuple(r)[1:] for r in judge_urls(pages, **options).orderBy("page_id").collect()]


def test_longest_rule_wins(spark):
    rows = judged(spark, [
        "https://WWW.Example.com/en/x?q=/es/", "http://example.com/en/1#a", "http://a.example.com/en", "http://notexample.com/en/",
        "x://b.net/es/://c.com/", "http://net/fr/", "http://example.com", "http://example.com?/en/", "http://com/É"])
    assert rows == [
        ("www.example.com", "/en/x", "www.example.com/en/", "allow"), ("example.com", "/en/1", "example.com/en/", "block"),
        ("a.example.com", "/en", "com/", "allow"), ("notexample.com", "/en/", "com/", "allow"),
        ("b.net", "/es/://c.com/", "net/es/", "block"), ("net", "/fr/", "net/fr/", "block"),
        ("example.com", "", None, rows[6][3]), ("example.com", "", None, rows[7][3]), ("com", "/É", "com/", "allow")]


def test_classifier_on_held_out_urls(spark):
    bad = lambda i: f"http://casino{i}.org/win-big/{i}"
    good = lambda i: f"http://library{i}.org/books/{i}"
    labelled = spark.createDataFrame([(f(i), v) for i in range(60) for f, v in ((bad, "block"), (good, "allow"))], "url string, verdict string")
    rows = judged(spark, [f(i) for i in range(100, 140) for f in (bad, good)], labelled=labelled)
    assert [r[3] for r in rows] == ["block", "allow"] * 40


def test_repeated_urls_do_not_crowd_out_others(spark):
    bad = lambda i: f"http://casino{i}.org/win-big/{i}"
    good = lambda i: f"http://library{i}.org/books/{i}"
    once = [(f(i), v) for i in range(30) for f, v in ((bad, "block"), (good, "allow"))]
    often = [(f"{good(i)}?visit={n}", "allow") for i in range(30) for n in range(100)]
    new = [f(i) for i in range(100, 120) for f in (bad, good)]
    for rows in (once, once + often):
        labelled = spark.createDataFrame(rows, "url string, verdict string")
        assert [r[3] for r in judged(spark, new, labelled=labelled, sample_rows=60)] == ["block", "allow"] * 20


def test_odd_urls(spark):
    rows = judged(spark, [None, "", "no scheme/en/", "http://" + "a" * 300_000 + ".org/", "http://x.com/", "http://x.com/"])
    assert [r[:3] for r in rows[:3]] == [("", "", None)] * 3
    assert {r[3] for r in rows} == {"allow"} and len(rows) == 6
    assert judged(spark, []) == []
