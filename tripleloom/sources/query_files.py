"""Reader and parser for query files, each containing one basic graph pattern in braces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, replace, url_decode

from tripleloom.functions.statements import tokenize_query, parse_triple_patterns
from tripleloom.functions.terms import RDF_TYPE
from tripleloom.operators.relational import create_local_df


def read_query_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a folder as (file_name, query_text), including empty files."""
    texts = spark.read.text(folder, wholetext=True)
    # Spark lists empty files but does not scan them, so add a placeholder row for each listed file.
    placeholders = [(path.rpartition("/")[2], "") for path in texts.inputFiles()]
    all_files = create_local_df(spark, placeholders, "name string, text string").union(
        texts.select("_metadata.file_name", "value")
    )
    file_name = url_decode(replace("name", lit("+"), lit("%2B"))).alias("file_name")
    return all_files.groupBy(file_name).agg(F.max("text").alias("query_text"))


def parse_queries(query_files: DataFrame, type_predicate: str = RDF_TYPE) -> DataFrame:
    """Return (file_name, patterns) with each query's (s, p, o) patterns, or null if the query is invalid."""
    tokens = query_files.select(
        "file_name", explode(array(tokenize_query("query_text"))).alias("tokens")
    )
    return tokens.select(
        "file_name",
        parse_triple_patterns(col("tokens"), type_predicate).alias("patterns"),
    )


def explode_patterns(queries: DataFrame) -> DataFrame:
    """Explode valid ``parse_queries`` rows into (query_id, pattern_no, s, p, o), using file names as query IDs."""
    exploded = queries.selectExpr(
        "file_name AS query_id", "posexplode(patterns) AS (pattern_no, pattern)"
    )
    return exploded.select("query_id", "pattern_no", "pattern.*")
