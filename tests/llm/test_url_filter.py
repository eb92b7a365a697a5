from itertools import product

from shopmood.llm import queries, statements
from shopmood.llm.url_filter import classify_urls
from shopmood.sources.storage import create_small_df
from tests.llm.corpus import run_reference_sql
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples

# Each case is a synthetic URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://A.Example.ORG/es/1?x=/de/#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/199",
        "example.org",
        "/en/199",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://É.com/de/\n://y", "É.com", "/de/\n://y", "com/de/", "block"),
    ("http://com/fr", "com", "/fr", None, "allow"),
    (
        f"http://{'a.' * 5000}com/de/{'b' * 50_000}",
        f"{'a.' * 5000}com",
        f"/de/{'b' * 50_000}",
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def apply_url_rules(spark, pages, rules=queries.URL_RULES, **options):
    pages = create_small_df(spark, pages, "page_id long, url string").selectExpr(
        "*", "1 AS host", "2 AS rule"
    )
    return classify_urls(
        pages,
        create_small_df(spark, rules, "host string, path string, verdict string"),
        **options,
    )


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.url_filter(spark, sample_dir)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
    assert_same_rows(
        result_df, run_reference_sql(sample_dir, statements.URL_FILTER_SQL)
    )


def test_parses_and_classifies_example_urls(spark, as_if_large):
    result_df = apply_url_rules(
        spark, [(page_id, case[0]) for page_id, case in enumerate(CASES)]
    )
    assert collect_sorted_tuples(result_df) == [
        (page_id, *case[1:]) for page_id, case in enumerate(CASES)
    ]


def test_hash_prefix_collisions_do_not_cause_false_matches(spark):
    rules = [(f"site{page_id}.example", "/", "block") for page_id in range(0, 600, 2)]
    pages = [(page_id, f"http://www.site{page_id}.example/a") for page_id in range(600)]
    result_df = apply_url_rules(spark, pages, rules, prefix_bytes=1).select(
        "page_id", "verdict"
    )
    assert collect_sorted_tuples(result_df) == [
        (page_id, "allow" if page_id % 2 else "block") for page_id in range(600)
    ]


def test_handles_tied_rules_nulls_and_duplicates(spark):
    rules = [
        ("A.b", "/", "allow"),
        *[("b", "/xy", "block")] * 2,
        ("c", None, "allow"),
        (None, "/", "x"),
    ]
    pages = [
        (1, "s://a.b/xyz"),
        (1, "s://a.b/xyz"),
        (2, "s://a.b/"),
        (3, "s://d/"),
        (None, "s://c"),
    ]
    result_df = apply_url_rules(spark, pages, rules, default="review").select(
        "page_id", "verdict"
    )
    assert collect_sorted_tuples(result_df) == [
        (1, "block"),
        (1, "block"),
        (2, "allow"),
        (3, "review"),
        (None, "allow"),
    ]


def test_empty_tables(spark):
    assert apply_url_rules(spark, []).collect() == []
    assert collect_sorted_tuples(apply_url_rules(spark, [(1, "s://a/")], [])) == [
        (1, "a", "/", None, "allow")
    ]


def test_matches_brute_force_for_rules_of_any_length(spark):
    hosts = [
        "b",
        "a.b",
        "xa.b",
        *(f"{prefix}{'a.' * 200}b" for prefix in ("", "c.", "c")),
    ]
    paths = ["", "/", "/p", *(f"/{'p' * 3000}{suffix}" for suffix in ("", "q", "r/s"))]
    rules = [
        (*rule, ("allow", "block")[index % 2])
        for index, rule in enumerate(product(hosts[1:5:2], paths[2:5]))
    ]
    rules.append((hosts[4], "/", "block"))
    host_path_pairs = list(
        product([*hosts, "a." * 150 + "b"], [*paths, "/" + "p" * 2500])
    )
    expected = []
    for page_id, (host, path) in enumerate(host_path_pairs):
        matching_rules = [
            (h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(
                    matching_rules,
                    key=lambda rule: len(rule[0]),
                    default=(None, "allow"),
                ),
            )
        )
    pages = [
        (page_id, f"s://{host}{path}")
        for page_id, (host, path) in enumerate(host_path_pairs)
    ]
    assert collect_sorted_tuples(apply_url_rules(spark, pages, rules)) == expected
