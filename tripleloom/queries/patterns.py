"""Queries that evaluate common basic graph pattern (BGP) shapes against the triple table."""

from pyspark.sql import DataFrame, SparkSession

from tripleloom.operators import matching
from tripleloom.operators.matching import count_matches, match
from tripleloom.queries.inputs import Inputs, patterns

POSTGRADUATES = patterns("?x a :Postgraduate")
HELD_PAPERS = patterns(":university/0 :holds ?paper")
ENROLMENTS = patterns("?student :enrolledIn ?course")
UNIVERSITY_FACTS = patterns(":university/0 ?p ?o")
COUNTRY_MENTIONS = patterns("?s ?p :country/0")
STAFF_TIES = patterns(":staff/0 ?p :institute/0")
PROFESSOR_FACTS = patterns("?s a :Professor", "?s ?p ?o")
COURSE_POSTGRADUATES = patterns("?x a :Postgraduate", "?x :enrolledIn :course/0")
PROFESSOR_CONTACTS = patterns(
    "?x a :Professor",
    "?x :employedBy :institute/0",
    "?x :name ?name",
    "?x :email ?email",
    "?x :phone ?phone",
)
POSTGRADUATE_EMAILS = patterns(
    "?x a :Postgraduate",
    "?y a :Institute",
    "?x :studiesAt ?y",
    "?y :unitOf :university/0",
    "?x :email ?email",
)
TAUGHT_UNDERGRADUATES = patterns(
    "?x a :Undergraduate", "?y a :Course", "?x :enrolledIn ?y", ":staff/0 :teaches ?y"
)
HOME_GROWN_POSTGRADUATES = patterns(
    "?x a :Postgraduate",
    "?y a :University",
    "?z a :Institute",
    "?x :studiesAt ?z",
    "?z :unitOf ?y",
    "?x :firstDegreeFrom ?y",
)
SUPERVISOR_SEMINARS = patterns(
    "?x a :Postgraduate",
    "?y a :Professor",
    "?z a :Seminar",
    "?x :supervisor ?y",
    "?y :teaches ?z",
    "?x :enrolledIn ?z",
)
CO_STARS = patterns(
    "?x a :Actor",
    "?y a :Actor",
    "?film a :Film",
    "?film :features ?x",
    "?film :features ?y",
)
CROSSOVER_BANDS = patterns(
    "?x a :Band",
    "?x :genre :genre/0",
    "?x :genre :genre/1",
    "?x :genre :genre/2",
    "?x :genre :genre/3",
)
KINDS_AND_PAPERS = patterns(":university/0 a ?kind", ":university/0 :holds ?paper")
AUTHORED_PAPERS = patterns(
    "?x a :Paper",
    "?x :title ?title",
    "?x :abstract ?abstract",
    "?x :year ?published",
    "?x :author ?author",
)
CLASSMATES = patterns(
    "?x a :Postgraduate", "?x :enrolledIn ?c", "?c a :Course", "?y :enrolledIn ?c"
)
SUPERVISIONS = patterns("?student :supervisor ?staff", "?student :studiesAt ?institute")
APPOINTMENTS = patterns("?staff :employedBy ?institute", "?staff :name ?name")


def match_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ``?s p o`` to find the instances of one class."""
    return match(Inputs(spark, data_dir).graph(), POSTGRADUATES)


def match_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ``s p ?o`` to find the papers held by one university."""
    return match(Inputs(spark, data_dir).graph(), HELD_PAPERS)


def match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ``?s p ?o`` to find all (student, course) enrolments."""
    return match(Inputs(spark, data_dir).graph(), ENROLMENTS)


def match_outgoing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ``s ?p ?o`` to find all outgoing edges of one university."""
    return match(Inputs(spark, data_dir).graph(), UNIVERSITY_FACTS)


def match_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ``?s ?p o`` to find all incoming edges of one country, the largest hub node."""
    return match(Inputs(spark, data_dir).graph(), COUNTRY_MENTIONS)


def match_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ``s ?p o`` to find the predicates linking one staff member to one institute."""
    return match(Inputs(spark, data_dir).graph(), STAFF_TIES)


def match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ``?s ?p ?o`` to find all triples whose subject is a professor."""
    return match(Inputs(spark, data_dir).graph(), PROFESSOR_FACTS)


def bgp_typed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a type pattern and a link to a constant to find the postgraduates in one course."""
    return match(Inputs(spark, data_dir).graph(), COURSE_POSTGRADUATES)


def bgp_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a star pattern to find the name, email and phone of one institute's professors."""
    return match(Inputs(spark, data_dir).graph(), PROFESSOR_CONTACTS)


def bgp_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a branching chain to find the postgraduates at one university's institutes and their emails."""
    return match(Inputs(spark, data_dir).graph(), POSTGRADUATE_EMAILS)


def bgp_shared_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use an object-object join to find the undergraduates in one teacher's courses."""
    return match(Inputs(spark, data_dir).graph(), TAUGHT_UNDERGRADUATES)


def bgp_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a cycle through hub nodes to find postgraduates studying at the university of their first degree."""
    return match(Inputs(spark, data_dir).graph(), HOME_GROWN_POSTGRADUATES)


def bgp_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a triangle of many-to-many links to find postgraduates in a seminar taught by their supervisor."""
    return match(Inputs(spark, data_dir).graph(), SUPERVISOR_SEMINARS)


def bgp_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join one predicate to find ordered pairs of actors in the same film."""
    return match(Inputs(spark, data_dir).graph(), CO_STARS)


def bgp_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect several constraints on one variable to find the bands that play all four given genres."""
    return match(Inputs(spark, data_dir).graph(), CROSSOVER_BANDS)


def bgp_disconnected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join patterns with no shared variable, pairing each class of one university with each paper it holds."""
    return match(Inputs(spark, data_dir).graph(), KINDS_AND_PAPERS)


def project_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each paper's title and year without deduplicating, giving one row per author."""
    return match(
        Inputs(spark, data_dir).graph(),
        AUTHORED_PAPERS,
        select=["?title", "?published"],
    )


def count_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the (postgraduate, course, classmate) solutions without enumerating them."""
    return count_matches(Inputs(spark, data_dir).graph(), CLASSMATES)


def join_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the results of two queries to find students whose supervisor works at their own institute."""
    graph = Inputs(spark, data_dir).graph()
    return matching.join_solutions(
        match(graph, SUPERVISIONS), match(graph, APPOINTMENTS)
    )
