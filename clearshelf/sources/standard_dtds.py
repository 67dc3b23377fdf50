"""Default document types used to seed a catalogue when none are provided."""

from pyspark.sql import DataFrame, SparkSession

from clearshelf.sources.schemas import SCHEMAS

# The public identifiers of the JATS and NLM article DTDs, and the two common schemas for laws.
STANDARD_DTDS = [
    (
        1,
        "sci",
        "jats-v1.0",
        "jats",
        "1.0",
        'article PUBLIC "-//NLM//DTD JATS (Z39.96) Journal Publishing DTD v1.0 20120330//EN"'
        ' "JATS-journalpublishing1.dtd"',
        "https://jats.nlm.nih.gov/publishing/1.0/",
    ),
    (
        2,
        "sci",
        "jats-v1.1",
        "jats",
        "1.1",
        'article PUBLIC "-//NLM//DTD JATS (Z39.96) Journal Publishing DTD v1.1 20150430//EN"'
        ' "JATS-journalpublishing1.1.dtd"',
        "https://jats.nlm.nih.gov/publishing/1.1/",
    ),
    (
        3,
        "sci",
        "nlm-v3.0",
        "jats",
        "3.0",
        'article PUBLIC "-//NLM//DTD Journal Publishing DTD v3.0 20080202//EN"'
        ' "http://dtd.nlm.nih.gov/publishing/3.0/journalpublishing3.dtd"',
        "https://dtd.nlm.nih.gov/publishing/3.0/",
    ),
    (4, "law", "lexml-v1.0", "lexml", "1.0", None, None),
    (5, "law", "akn-v1.0", "akn", "1.0", None, None),
]


def standard_dtds(spark: SparkSession) -> DataFrame:
    """Return the standard document types as a DataFrame with the ``dtds`` schema."""
    return spark.createDataFrame(STANDARD_DTDS, SCHEMAS["dtds"])
