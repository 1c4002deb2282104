"""Test the built-in queries on small tables against hand-computed expected rows."""

import hashlib

import pytest

from tests.helpers import assert_rows_equal
from tests.made_up import START, write_tables
from tripleloom.queries import ingest, layouts, patterns, workloads
from tripleloom.session import run_concurrently


def spell(word: str):
    """Parse a shorthand token: ``:name`` is an IRI, ``a`` the type predicate, ``-`` null, and ``[x,y]`` a list."""
    if word.startswith("["):
        return [spell(item) for item in word[1:-1].split(",") if item]
    if word.startswith(":"):
        return f"<http://kg.example/{word[1:]}>"
    return (
        int(word)
        if word.isdigit()
        else {"a": "<http://rdf.example/type>", "-": None}.get(word, word)
    )


def rows(text: str) -> list[tuple]:
    return [tuple(map(spell, row.split())) for row in text.split(";")]


# Partition 0 has 6 rows: ann's four, plus bo's :Person and :livesIn. Partition 2 has 3: :knows, plus bo's :Mayor and
# :livesIn. Partition 1 has 5: those three, oslo's class and ann's :livesIn. Residual partition 3 has the last three triples.
TOWN_TRIPLES = """:ann a :Person; :ann :name "Ann"; :ann :livesIn :oslo; :ann :knows :bo; :bo a :Person; :bo a :Mayor;
    :bo :livesIn :oslo; :oslo a :City; :cy a :Person; :cy :name "Cy"; :rex a :Dog"""
CLASS_LAYOUT = ":Person 0; :City 1; :Mayor 1; :Mayor 2"
QUERY_LOG = """1 0 ?x a :Person; 1 1 ?x a :Mayor; 1 2 ?x :livesIn ?y; 2 0 ?x a :Person; 2 1 ?y a :City; 2 2 ?x :livesIn ?y;
    3 0 :ann :knows :bo; 3 1 :cy :name "Cy"; 4 0 :bo ?p ?o; 5 0 :rex ?p ?o; 6 0 ?s ?p :oslo; 7 0 ?s ?p "Ann\""""
# Synthetic test data, including the malformed lines.
DUMP_LINES = [
    "# note",
    "<a> <b> <c> .",
    "<a> <b>",
    "<a>\t<b>  <c>",
    None,
    '<a> <b> "open',
]
SCHEMA_LINES = [
    "http://x/A http://x/near http://x/B",
    "http://x/near http://owl/inverseOf http://x/far",
    "http://x/near http://rdfs/subPropertyOf http://x/at",
    "http://x/A http://x/is http://owl/Class",
    "_:b1 http://x/near http://x/B",
    "http://x/classroom http://x/hasClass http://x/B .",
]

TOWN_CASES = {
    layouts.class_home: ":Person 0 6; :City 1 5; :Mayor 2 3",
    layouts.resource_home: ":ann 0; :cy 0; :oslo 1; :bo 2; :rex -",
    layouts.predicate_index: """0 :ann [:knows,:livesIn,:name,a] []; 0 :bo [:livesIn,a] [:knows]; 0 :oslo [] [:livesIn];
        0 :Person [] [a]; 1 :ann [:knows,:livesIn] []; 1 :bo [:livesIn,a] [:knows]; 1 :oslo [a] [:livesIn];
        1 :City [] [a]; 1 :Mayor [] [a]; 2 :ann [:knows] []; 2 :bo [:livesIn,a] [:knows]; 2 :oslo [] [:livesIn];
        2 :Mayor [] [a]; 3 :cy [:name,a] []; 3 :rex [a] []; 3 :Person [] [a]; 3 :Dog [] [a]""",
    workloads.route_patterns: """1 0 :Person 0; 1 1 :Mayor 2; 1 2 :Mayor 2; 2 0 :Person 0; 2 1 :City 1; 2 2 :City 1;
        3 0 :bo 2; 3 1 :cy 0; 4 0 :bo 2; 5 0 :rex -; 6 0 :oslo 1; 7 0 - -""",
    # Queries 5 and 7 have no home partition, so they scan every fragment.
    workloads.fragment_demand: """0 a 2 4 2 8; 0 :name 1 3 1 3; 0 :livesIn 2 2 0 4; 0 :knows 1 2 0 2; 1 a 2 4 2 8;
        1 :livesIn 2 4 2 8; 1 :knows 1 3 1 3; 2 a 1 4 2 4; 2 :livesIn 1 4 2 4; 2 :knows 1 4 2 4; 3 a 2 2 0 4;
        3 :name 1 2 0 2""",
    workloads.prune_variable_predicates: "4 0 :bo 4 6 3; 5 0 :rex 1 2 1; 6 0 :oslo 1 2 2; 7 0 - 12 17 1",
    ingest.dump_line_report: "one.nt 6 2 2 2 1 2; two.nt 1 0 0 1 1 -",
    ingest.drop_ontology_axioms: """<http://x/A> <http://x/near> <http://x/B>;
        <http://x/classroom> <http://x/hasClass> <http://x/B>""",
}

LONGEST = f"<{'é' * 147}>"
TOO_LONG = f"<{'p' * 148}>"
TERM_TRIPLES = f"""<s> a "C"; _:b <wikiPageWikiLinks> <o<>; <s> <WikiPageWikiLink> "<1>"^^<int>; <s> {LONGEST} _:b;
    <s> {TOO_LONG} <o>"""

# Maps each query to (input graph, expected row). Each graph contains exactly one match, plus near misses.
PATTERN_CASES = {
    patterns.match_subjects: (":p a :Postgraduate; :u a :Undergraduate", ":p"),
    patterns.match_objects: (":university/0 :holds :p; :university/1 :holds :q", ":p"),
    patterns.match_pairs: (":s :enrolledIn :c; :s :teaches :d", ":s :c"),
    patterns.match_outgoing: (
        ":university/0 :in :c; :i :unitOf :university/0",
        ":in :c",
    ),
    patterns.match_incoming: (":u :in :country/0; :country/0 :in :world", ":u :in"),
    patterns.match_between: (
        ":staff/0 :heads :institute/0; :institute/0 :pays :staff/0",
        ":heads",
    ),
    patterns.match_all: (":p a :Professor; :q :knows :p", ":p a :Professor"),
    patterns.bgp_typed_lookup: (
        ":p a :Postgraduate; :p :enrolledIn :course/0; :u :enrolledIn :course/0",
        ":p",
    ),
    patterns.bgp_star: (
        ':p a :Professor; :p :employedBy :institute/0; :p :name "n"; :p :email "e"; :p :phone "t"; :q :name "m"',
        ':p "n" "e" "t"',
    ),
    patterns.bgp_chain: (
        ':p a :Postgraduate; :i a :Institute; :p :studiesAt :i; :i :unitOf :university/0; :p :email "e"; :i :email "f"',
        ':p :i "e"',
    ),
    patterns.bgp_shared_object: (
        ":u a :Undergraduate; :c a :Course; :d a :Course; :u :enrolledIn :c; :u :enrolledIn :d; :staff/0 :teaches :c",
        ":u :c",
    ),
    patterns.bgp_cycle: (
        """:p a :Postgraduate; :u a :University; :v a :University; :i a :Institute; :p :studiesAt :i; :i :unitOf :u;
        :p :firstDegreeFrom :u; :p :firstDegreeFrom :v""",
        ":p :u :i",
    ),
    patterns.bgp_triangle: (
        """:p a :Postgraduate; :t a :Professor; :s a :Seminar; :r a :Seminar; :p :supervisor :t; :t :teaches :s;
        :p :enrolledIn :s; :p :enrolledIn :r""",
        ":p :t :s",
    ),
    patterns.bgp_self_join: (
        ":x a :Actor; :f a :Film; :f :features :x; :f :features :dog",
        ":x :x :f",
    ),
    patterns.bgp_intersection: (
        ":b a :Band; :c a :Band; :c :genre :genre/0;"
        + ";".join(f":b :genre :genre/{i}" for i in range(4)),
        ":b",
    ),
    patterns.bgp_disconnected: (
        ":university/0 a :University; :university/0 :holds :p",
        ":University :p",
    ),
}


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    tables = {
        "triples": rows(f"{TOWN_TRIPLES}; :ann :knows :bo; :ann :knows -"),
        "class_layout": rows(CLASS_LAYOUT),
        "query_patterns": [(*row, START) for row in rows(QUERY_LOG)],
        "dump_lines": [
            *((i, "one.nt", line) for i, line in enumerate(DUMP_LINES)),
            (9, "two.nt", DUMP_LINES[1]),
        ],
        "schema_lines": list(enumerate(SCHEMA_LINES)),
    }
    data_dir = write_tables(tmp_path_factory.mktemp("town"), tables)
    results = run_concurrently(
        spark,
        *(lambda query=query: query(spark, data_dir).toArrow() for query in TOWN_CASES),
    )
    return dict(zip(TOWN_CASES, results))


@pytest.mark.parametrize("query", TOWN_CASES)
def test_query_returns_expected_rows_on_town_dataset(town, query):
    assert_rows_equal(town[query], rows(TOWN_CASES[query]))


def test_term_classification_filtering_stripping_and_hashing(spark, tmp_path):
    triples = rows(TERM_TRIPLES)
    data_dir = write_tables(tmp_path, {"triples": triples})
    kinds = ["type", "link", "literal", "link", "link"]
    assert_rows_equal(
        ingest.classify_triples(spark, data_dir),
        [(*triple, kind) for triple, kind in zip(triples, kinds)],
    )
    assert_rows_equal(
        ingest.filter_predicates(spark, data_dir), [triples[0], triples[2], triples[3]]
    )
    expected_stripped = f"""s http://rdf.example/type "C"; _:b wikiPageWikiLinks o; s WikiPageWikiLink "<1>"^^<int>;
        s {"é" * 147} _:b; s {"p" * 148} o"""
    assert_rows_equal(ingest.strip_brackets(spark, data_dir), rows(expected_stripped))
    term_ids = {
        term: int(hashlib.md5(term.encode()).hexdigest()[:15], 16)
        for triple in triples
        for term in triple
    }
    assert_rows_equal(
        ingest.hash_term_ids(spark, data_dir),
        [(s, p, o, term_ids[s], term_ids[o]) for s, p, o in triples],
    )


@pytest.mark.parametrize("query", PATTERN_CASES)
def test_pattern_query_returns_single_expected_match(spark, tmp_path, query):
    graph, expected = map(rows, PATTERN_CASES[query])
    assert_rows_equal(
        query(spark, write_tables(tmp_path, {"triples": graph})), expected
    )
