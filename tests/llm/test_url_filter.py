from martlens.llm.url_filter import Rule, judged

RULES = [Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("com/de/", "block"), Rule("com/fr/", "allow")]


def verdicts(spark, urls, rules=RULES, labelled=None):
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as host", "2 as grams")
    return [tuple(r) for r in judged(table, rules, labelled).orderBy("page_id").select("host", "path", "rule", "verdict").collect()]


def test_hosts_paths_and_longest_rules(spark):
    urls = ["HTTPS://A.Example.ORG/es/X?q=/de/", "http://example.org/en", "x.com/de/1", None, "", "ftp://com/de/", "a://b.com?u=c://d/e", "http://notorg/", "http://x.org", "http://É.org/\n/a#b"]
    found = verdicts(spark, urls)
    assert [r[:3] for r in found] == [
        ("a.example.org", "/es/X", "example.org/es/"),
        ("example.org", "/en", "org/"),
        ("", "", None),
        ("", "", None),
        ("", "", None),
        ("com", "/de/", "com/de/"),
        ("b.com", "", None),
        ("notorg", "/", None),
        ("x.org", "", None),
        ("É.org", "/\n/a", "org/"),
    ]
    assert [r[3] for r in found[:2]] == ["block", "allow"]
    assert {r[3] for r in found} <= {"allow", "block"}


def test_classifier_learns_from_labels(spark):
    # Made-up hosts: spam names and news names, some held out.
    spam = [f"http://cheap-pills-{i}.biz/buy/{i}" for i in range(80)]
    news = [f"http://daily-news-{i}.info/story/{i}" for i in range(80)]
    labelled = spark.createDataFrame([(u, "block") for u in spam[:60]] + [(u, "allow") for u in news[:60]], "url string, verdict string")
    found = verdicts(spark, spam[60:] + news[60:], [], labelled)
    assert [r[3] for r in found] == ["block"] * 20 + ["allow"] * 20


def test_without_examples_all_are_allowed(spark):
    assert verdicts(spark, ["http://a.b/c"], []) == [("a.b", "/c", None, "allow")]
    assert verdicts(spark, []) == []
