"""Small test tables covering edge cases. All data, including the corrupted text, is synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute
from tripleloom.queries.inputs import SCHEMAS, TYPE, term

START = datetime(2026, 3, 1, tzinfo=UTC)

EDGE_CASE_TERMS = [
    "",
    '""',
    '"a, b . c"@en',
    r'"quote \" and backslash \\"',
    '"tab\there"',
    '"line\nbreak"',
    '"carriage\r\nreturn\r"',
    '" padded "  ',
    '"<b>"^^<http://xsd.example/html>',
    '"\U0001f600 \uff5e"',
    '"' + 'long \\" ' * 8000 + '"',
    "#hash",
    "null",
    "\\N",
    "_:blank",
    "<http://kg.example/it's?x=1>",
    "<http://kg.example/\U0001f600>",
    "<http://kg.example/\uff5e>",
]
EDGE_CASE_PREDICATES = [
    term(f":{p}")
    for p in ("homePage", "homepage", "a=b%c/\U0001f600", "wikiPageWikiLink", "x" * 200)
]

EDGE_CASE_LINES = [
    None,
    "",
    " \t ",
    "  # a comment",
    ".",
    "<a> <b>",
    "<a> <b> .",
    '<a> <b> "never closed .',
    '<a> <b> "escaped at the end\\" .',
    '<a> <b> x"y z',
    '<a> <b> <c> "open in a fourth term',
    '<a>\t\t<b>  "a b . c"@en.',
    "http://x/a http://x/b http://x/c",
    "HTTP://x/a <b> httpish .",
    '_:b1 <b> "" . # trailing comment',
    '<a> <b> "ends in a backslash \\\\" .',
    "<a> <b> <c>..",
    "<a> <b> <c>\r",
    '<a> <b> "\u2028 \u00a0 \U0001f600" .',
    '<a> <b> "' + 'x\\" ' * 20000 + '" .',
]

QUERY_TEXTS = {
    "crlf.txt": f"select *\r\nwhere {{?x a {term(':Professor')} .\r\n?x http://kg.example/employedBy ?y .\r\n}}",
    "describe.txt": f"{{ {term(':staff/0')} rdf:type ?k . {term(':staff/0')} ?p ?o }}",
    "case.txt": f"{{ ?x {term(':prerequisite')} ?X . ?X {term(':prerequisite')} ?x }}",
    "ground.txt": f"{{ {term(':staff/0')} a {term(':Professor')} }}",
    "quoted.txt": f'{{ ?x {term(":label")} "a, b . c"@en . ?x ?p "}} \\" {{" }}',
    "empty.txt": "",
    "no_patterns.txt": "SELECT * WHERE { }",
    "two_dots.txt": "{ ?a ?b ?c . . }",
    "four_terms.txt": "{ ?a ?b ?c ?d }",
    "open_quote.txt": '{ ?a ?b "c }',
    "backwards.txt": "} ?a ?b ?c {",
}

_ENTITY_SPECS = {
    "student": (14, ["Postgraduate", "Postgraduate", "Undergraduate", "Tutor"]),
    "staff": (5, ["Professor", "Dean"]),
    "course": (6, ["Course", "Seminar"]),
    "institute": (3, ["Institute"]),
    "university": (2, ["University", "Place"]),
    "paper": (4, ["Paper"]),
    "film": (3, ["Film"]),
    "actor": (4, ["Actor"]),
    "band": (3, ["Band"]),
    "genre": (4, []),
    "company": (3, ["Company", "Studio"]),
    "software": (3, ["Software"]),
    "city": (1, ["Place"]),
    "country": (1, ["Place"]),
}
_LINK_SPECS = """student enrolledIn course 3, student supervisor staff 1, student studiesAt institute 1,
    student firstDegreeFrom university 1, student livesIn country 1, staff teaches course 3,
    staff employedBy institute 2, institute unitOf university 2, university holds paper 2, paper author staff 2,
    course prerequisite course 2, film features actor 3, band genre genre 9, company foundedIn city 1,
    software madeBy company 1, city locatedIn country 1"""
_PROPERTIES = {
    "student": ["email"],
    "staff": ["name", "email", "phone"],
    "paper": ["title", "abstract", "year"],
    "film": ["title", "summary"],
}
_CLASS_LAYOUT = {
    "Postgraduate": [1, 2, 1],
    "Undergraduate": [1],
    "Professor": [2, 5],
    "Dean": [0],
    "Course": [1, 5],
    "Seminar": [5],
    "Institute": [0],
    "University": [0, 2],
    "Film": [2],
    "Company": [0, 5],
    "Studio": [1],
    "Unused": [7],
}


def _generate_triples(rng: random.Random) -> list[tuple]:
    def get_entity_iris(entity_type: str) -> list[str]:
        return [
            term(f":{entity_type}/{i}") for i in range(_ENTITY_SPECS[entity_type][0])
        ]

    rows = []
    for entity_type, (_, classes) in _ENTITY_SPECS.items():
        for i, resource in enumerate(get_entity_iris(entity_type)):
            assigned_classes = (
                classes
                if i == 0
                else rng.sample(classes, min(len(classes), rng.choice([1, 1, 2])))
            )
            rows += [(resource, TYPE, term(f":{name}")) for name in assigned_classes]
            for name in _PROPERTIES.get(entity_type, []):
                rows += [
                    (resource, term(f":{name}"), f'"{name} {n}"')
                    for n in range(rng.choice([1, 1, 2]))
                ]
    for source, name, target, fanout in map(str.split, _LINK_SPECS.split(",")):
        rows += [
            (s, term(f":{name}"), rng.choice(get_entity_iris(target)))
            for s in get_entity_iris(source) * int(fanout)
        ]

    rows += [(term(":film/0"), term(":summary"), value) for value in EDGE_CASE_TERMS]
    rows += [
        (term(":note/0"), term(":label"), value)
        for value in EDGE_CASE_TERMS
        if value.startswith('"')
    ]
    rows += [
        (rng.choice(EDGE_CASE_TERMS), p, term(":staff/1")) for p in EDGE_CASE_PREDICATES
    ]
    rows += [
        (term(":staff/0"), term(":sameAs"), term(":staff/0")),
        (term(":staff/0"), term(":heads"), term(":institute/0")),
        (term(":hermit/0"), TYPE, term(":Professor")),
        (term(":hermit/0"), term(":name"), '"no links"'),
        (term(":student/1"), TYPE, '"a literal as class"'),
        ('"a literal as subject"', TYPE, term(":Company")),
        ('"a literal as subject"', term(":foundedIn"), term(":city/0")),
        (term(":film/1"), TYPE, term(":Software")),
        (term(":film/1"), term(":madeBy"), '"a literal as subject"'),
        (term(":Film"), TYPE, term(":Course")),
        (None, TYPE, term(":Film")),
        (term(":staff/0"), None, term(":ghost/0")),
        (term(":ghost/1"), term(":name"), None),
    ]
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _generate_changes(rng: random.Random, triples: list[tuple]) -> list[tuple]:
    targets = rng.sample(triples, 120)
    targets += [
        row for row in triples if row[1] in (term(":supervisor"), term(":employedBy"))
    ]
    targets += [
        (term(":hermit/0"), term(":teaches"), term(":course/0")),
        (term(":genre/0"), TYPE, term(":Film")),
    ]
    rows = []
    for change_id, triple in enumerate(targets + rng.choices(targets, k=80)):
        event_time = START + timedelta(minutes=30 * rng.randrange(8))
        delay = timedelta(seconds=rng.choice([0, 3600, 3601, 90000]))
        rows.append(
            (
                change_id,
                rng.choice(["add"] * 5 + ["delete"] * 3 + ["ADD"]),
                *triple,
                event_time,
                event_time + delay,
            )
        )
    return rows + rng.choices(rows, k=30)


def random_query(
    rng: random.Random, triples: list[tuple], n_patterns: int
) -> list[tuple]:
    """Generate a query of arbitrary shape. Most queries have matches because they are derived from adjacent triples."""
    sampled_triples = [rng.choice(triples)]
    while len(sampled_triples) < n_patterns:
        nodes = {node for s, _, o in sampled_triples for node in (s, o)}
        adjacent_triples = [
            row for row in triples if row[0] in nodes or row[2] in nodes
        ]
        sampled_triples.append(
            rng.choice(adjacent_triples if rng.random() < 0.85 else triples)
        )
    variables = ["?x", "?X", "?y", "?a.b", "?z", "?w", "?v", "?u"]
    substitutions: dict[str, str] = {}
    for row in sampled_triples:
        for value, variable_prob in zip(
            row, (0.75, 0.2, 0.3 if row[1] == TYPE else 0.7)
        ):
            if value not in substitutions:
                variable = (
                    rng.choice(variables)
                    if rng.random() < 0.1
                    else variables[len(substitutions) % len(variables)]
                )
                substitutions[value] = (
                    variable if rng.random() < variable_prob else value
                )
    return [tuple(substitutions[value] for value in row) for row in sampled_triples]


def _generate_run_logs(rng: random.Random) -> list[tuple]:
    rows = []
    for run_id in range(150):
        dataset = rng.choice(["a", "A", "b "])
        is_cold = rng.random() < 0.3
        time_ms = rng.choice([None, 0, 7, 4095, 4096, rng.randrange(10**7)])
        load_metrics = (
            (None, None)
            if is_cold
            else (rng.choice([None, rng.randrange(99)]), rng.randrange(99))
        )
        logged_at = START + timedelta(hours=4 * run_id)
        rows.append(
            (
                run_id,
                dataset,
                4,
                rng.choice(["q1", "q2"]),
                2,
                is_cold,
                time_ms,
                *load_metrics,
                logged_at,
            )
        )
    rows.append(
        (
            999,
            "never seen",
            9,
            "failing",
            7,
            False,
            None,
            1,
            1,
            START + timedelta(days=21),
        )
    )
    return rows + rows[:20]


def odd_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    triples = _generate_triples(rng)
    valid_triples = sorted({row for row in triples if None not in row})
    classes = brute.classes(valid_triples)
    schema_edges = sorted(
        {
            (a, p, b)
            for s, p, o in valid_triples
            if p != TYPE
            for a in classes[s]
            for b in classes[o]
        }
    )
    schema_edges += [
        ("_:anonymous", term(":about"), term(":Paper")),
        ("<urn:x:Class>", term(":about"), "<urn:x:Class>"),
    ]

    lines = [
        " ".join(row) + " ."
        for row in rng.choices(valid_triples, k=250)
        if "\n" not in "".join(row)
    ] + EDGE_CASE_LINES * 2
    rng.shuffle(lines)
    staged_terms = [
        None,
        "",
        " ",
        "<",
        ">",
        "a",
        " a\t",
        "kg:",
        "kg:a",
        "KG:a",
        "ext:x>",
        "rdf:type ",
        "x:kg:a",
    ]
    staged_terms += [
        "_:b>",
        '"a>',
        "http://a",
        " <http://a",
        "http://a>\t",
        "HTTP://a",
        "\nhttp://a",
    ]
    query_log = [
        (query_id, 2 * i, *pattern, START)
        for query_id in range(120)
        for i, pattern in enumerate(random_query(rng, valid_triples, 1 + query_id % 5))
    ]
    return {
        "triples": triples,
        "dump_lines": [
            (i, rng.choice(["a.nt", "b c=%.nt", "_hidden.nt"]), line)
            for i, line in enumerate(lines)
        ],
        "staged_triples": [
            (i, value, value, value) for i, value in enumerate(staged_terms)
        ],
        "triple_changes": _generate_changes(rng, triples),
        "query_patterns": query_log + query_log[:25],
        "run_logs": _generate_run_logs(rng),
        "schema_edges": schema_edges
        + schema_edges[:5]
        + [(None, term(":about"), term(":Paper"))],
        "schema_lines": list(
            enumerate([" ".join(edge) for edge in schema_edges] + EDGE_CASE_LINES[:10])
        ),
        "class_layout": [
            (term(f":{name}"), partition_id)
            for name, partition_ids in _CLASS_LAYOUT.items()
            for partition_id in partition_ids
        ],
        "landmarks": [
            (term(name),)
            for name in (":staff/0", ":staff/0", ":band/0", ":hermit/0", ":gone/0")
        ],
        "query_files": list(QUERY_TEXTS.items()),
    }


_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), directory / f"{name}.parquet"
        )
    return str(directory)
